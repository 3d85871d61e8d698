"""Training corpus preparation: extraction, filtering, deduplication, search and packing.

Spark handles partitioning and shuffles; within a task, NumPy and Arrow process bounded chunks.
Task functions are pickled by value, so this package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
