"""CLI entry point for ``python -m rostersift`` and spark-submit."""

import sys

from rostersift.cli import main

if __name__ == "__main__":
    sys.exit(main())
