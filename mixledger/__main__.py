"""CLI entry point for ``python -m mixledger`` and ``spark-submit``."""

from mixledger.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
