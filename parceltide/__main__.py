"""Entry point for ``python -m parceltide`` and ``spark-submit``."""

import sys

from parceltide.cli import main

if __name__ == "__main__":
    sys.exit(main())
