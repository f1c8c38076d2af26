"""CLI entry point for `python -m starmere` and spark-submit."""

import sys

from starmere.cli import main

if __name__ == "__main__":
    sys.exit(main())
