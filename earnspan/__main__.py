"""CLI entry point for ``python -m earnspan`` and ``spark-submit``."""

import sys

from earnspan.cli import main

if __name__ == "__main__":
    sys.exit(main())
