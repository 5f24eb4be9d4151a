"""CLI entry point for `python -m haulhouse` and spark-submit."""

import sys

from haulhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
