"""CLI entry point for ``python -m sluiceway``."""

import sys

from sluiceway.cli import main

sys.exit(main())
