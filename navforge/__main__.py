"""CLI entry point for ``python -m navforge`` and ``spark-submit``."""

import sys

from navforge.cli import main

sys.exit(main())
