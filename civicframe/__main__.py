"""Entry point for ``python -m civicframe`` and ``spark-submit``."""

import sys

from civicframe.cli import main

if __name__ == "__main__":
    sys.exit(main())
