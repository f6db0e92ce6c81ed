"""Entry point for ``python -m clipledger`` and ``spark-submit``."""

import sys

from clipledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
