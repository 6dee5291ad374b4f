"""Entry point for ``python -m windlass`` and ``spark-submit windlass/__main__.py``."""

import sys

from windlass.cli import main

if __name__ == "__main__":
    sys.exit(main())
