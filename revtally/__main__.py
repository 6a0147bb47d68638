"""Entry point for ``python -m revtally`` and ``spark-submit``."""

import sys

from revtally.cli import main

if __name__ == "__main__":
    sys.exit(main())
