"""CLI entry point for ``python -m phaseband`` and ``spark-submit``."""

from phaseband.cli import main

if __name__ == "__main__":
    main()
