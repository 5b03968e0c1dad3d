"""Entry point for ``python -m farehouse`` and ``spark-submit``."""

import sys

from farehouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
