"""CLI entry point for ``python -m sunloam`` and ``spark-submit``."""

from sunloam.cli import main

if __name__ == "__main__":
    main()
