"""CLI entry point for ``python -m frostline`` and ``spark-submit``."""

from frostline.cli import main

if __name__ == "__main__":
    main()
