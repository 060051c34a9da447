"""Entry point for running the CLI with `python -m heliotrip` or spark-submit."""

import sys

from heliotrip.cli import main

sys.exit(main())
