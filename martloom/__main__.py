"""CLI entry point for ``python -m martloom`` and ``spark-submit martloom/__main__.py``."""

import sys

from martloom.cli import main

sys.exit(main())
