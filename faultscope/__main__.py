"""CLI entry point for ``python -m faultscope`` and ``spark-submit``."""

from faultscope.cli import main

if __name__ == "__main__":
    main()
