"""CLI entry point for ``python -m fraudsieve`` and spark-submit."""

from fraudsieve.cli import main

if __name__ == "__main__":
    main()
