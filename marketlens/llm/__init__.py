"""Corpus operators for training data: search, dedup, filters, mixing and token files.

Tasks carry this package's Python code with them, so executors need only the
third-party libraries it uses.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
