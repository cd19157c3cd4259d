"""Entry point for `python -m veleta` and `spark-submit`."""

import sys

from veleta.cli import main

if __name__ == "__main__":
    sys.exit(main())
