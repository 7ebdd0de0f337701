"""CLI entry point for `python -m hourledger` and `spark-submit`."""

import sys

from hourledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
