"""Entry point for ``python -m tallystar`` and ``spark-submit``."""

import sys

from tallystar.cli import main

if __name__ == "__main__":
    sys.exit(main())
