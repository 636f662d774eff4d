"""Entry point for `python -m labstrata` and `spark-submit`."""

import sys

from labstrata.cli import main

if __name__ == "__main__":
    sys.exit(main())
