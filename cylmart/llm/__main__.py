"""CLI entry point for the named corpus queries: `python -m cylmart.llm --help`."""

from cylmart.cli import discover_commands, main
from cylmart.llm import queries

if __name__ == "__main__":
    main(offered=discover_commands(queries))
