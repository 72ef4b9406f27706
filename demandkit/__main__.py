"""``python -m demandkit``: see :mod:`demandkit.cli`."""

import sys

from demandkit.cli import main

sys.exit(main())
