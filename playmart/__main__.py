"""CLI entry point for `python -m playmart` and spark-submit."""

from playmart.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
