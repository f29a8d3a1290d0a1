"""Entry point for ``python -m gridmorrow`` and ``spark-submit``."""

from gridmorrow.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
