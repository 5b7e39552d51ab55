"""CLI entry point for ``python -m starloom`` and ``spark-submit``."""

import sys

from starloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
