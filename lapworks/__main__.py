"""CLI entry point for `python -m lapworks`."""

import sys

from lapworks.cli import main

sys.exit(main())
