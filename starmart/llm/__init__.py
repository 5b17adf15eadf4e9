"""LLM training data preparation: text extraction, filtering, deduplication and sequence packing.

Spark handles partitioning, shuffles and joins; NumPy processes Arrow batches within tasks. Each
operator selects only the columns it needs, so extra input columns never collide with its own.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
