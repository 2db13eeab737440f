"""CLI entry point for `python -m corater` and `spark-submit`."""

import sys

from corater.cli import main

sys.exit(main())
