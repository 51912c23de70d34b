"""Entry point for ``python -m linepulse`` and ``spark-submit``."""

import sys

from linepulse.cli import main

sys.exit(main())
