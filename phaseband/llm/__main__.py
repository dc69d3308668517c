"""CLI entry point for corpus jobs and queries: ``python -m phaseband.llm --help``."""

from phaseband.cli import main
from phaseband.llm import jobs, queries

if __name__ == "__main__":
    main(modules=[jobs, queries])
