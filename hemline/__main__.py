"""Entry point for ``python -m hemline`` and for ``spark-submit``."""

import sys

from hemline.cli import main

if __name__ == "__main__":
    sys.exit(main())
