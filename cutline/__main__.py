"""Entry point for ``python -m cutline`` and ``spark-submit``."""

import sys

from cutline.cli import main

sys.exit(main())
