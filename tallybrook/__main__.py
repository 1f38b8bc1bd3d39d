"""CLI entry point for ``python -m tallybrook`` and ``spark-submit``."""

from tallybrook.cli import main

if __name__ == "__main__":
    main()
