"""Operators that prepare text for training: deduplication, filtering, mixing, archives, search and tokens."""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions themselves, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
