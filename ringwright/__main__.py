"""Entry point for ``python -m ringwright`` and for ``spark-submit``."""

import sys

from ringwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
