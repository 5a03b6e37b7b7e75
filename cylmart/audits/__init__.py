"""Data quality audits for issues no constraint prevents: orphan keys, reused document numbers, duplicate customers."""
