"""``python -m tablemirror``, and the file to give to ``spark-submit``."""

import sys

from tablemirror.cli import main

if __name__ == "__main__":
    sys.exit(main())
