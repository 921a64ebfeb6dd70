"""CLI entry point. Run with ``python -m motorlake``, or pass this file to ``spark-submit``."""

from motorlake.cli import main

if __name__ == "__main__":
    main()
