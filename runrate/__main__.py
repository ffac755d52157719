"""Entry point for ``python -m runrate`` and ``spark-submit``."""

import sys

from runrate.cli import main

sys.exit(main())
