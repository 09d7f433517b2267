"""CLI entry point for ``python -m paymart`` and ``spark-submit``."""

import sys

from paymart.cli import main

sys.exit(main())
