"""Entry point for ``python -m meterspark`` and for ``spark-submit``."""

import sys

from meterspark.cli import main

if __name__ == "__main__":
    sys.exit(main())
