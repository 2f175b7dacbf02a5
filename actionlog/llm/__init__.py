"""Preparation of training text for language models: deduplication, filtering, extraction, search and mixing.

The code of this package travels with each task, so executors need not have it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
