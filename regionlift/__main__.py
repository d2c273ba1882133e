"""CLI entry point for `python -m regionlift` and `spark-submit`."""

from regionlift.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
