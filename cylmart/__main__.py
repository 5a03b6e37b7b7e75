"""CLI entry point for `python -m cylmart` and spark-submit."""

from cylmart.cli import main

if __name__ == "__main__":
    main()
