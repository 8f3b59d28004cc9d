"""CLI entry point for `python -m fareline` and spark-submit."""

from fareline.cli import main

if __name__ == "__main__":
    main()
