"""Entry point for ``python -m cartlake`` and ``spark-submit``."""

import sys

from cartlake.cli import main

sys.exit(main())
