"""CLI entry point for ``python -m tierfill`` and ``spark-submit``."""

from tierfill.cli import main

if __name__ == "__main__":
    main()
