"""Entry point for ``python -m faultline`` and ``spark-submit``."""

import sys

from faultline.cli import main

if __name__ == "__main__":
    sys.exit(main())
