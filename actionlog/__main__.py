"""``python -m actionlog <job> <input> <output>``."""

import sys

from actionlog.plans.cli import main

sys.exit(main())
