"""Entry point for ``python -m feedbackmart`` and ``spark-submit``."""

import sys

from feedbackmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
