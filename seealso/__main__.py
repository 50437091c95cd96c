"""CLI entry point for ``python -m seealso`` and ``spark-submit``."""

from seealso.cli import main

if __name__ == "__main__":
    main()
