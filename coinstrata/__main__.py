"""CLI entry point for ``python -m coinstrata`` and spark-submit."""

import sys

from coinstrata.cli import main

if __name__ == "__main__":
    sys.exit(main())
