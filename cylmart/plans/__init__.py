"""Daily and month-end pipelines that run the jobs in dependency order."""
