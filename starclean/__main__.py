"""CLI entry point for ``python -m starclean`` and ``spark-submit``."""

import sys

from starclean.cli import main

if __name__ == "__main__":
    sys.exit(main())
