"""CLI entry point. Run ``python -m tidemark``, or pass this file to ``spark-submit``."""

from tidemark.cli import main

if __name__ == "__main__":
    main()
