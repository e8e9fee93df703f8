"""Operators that turn a web crawl into training data for language models.

Spark handles partitioning, shuffles and joins; NumPy does the computation in small batches. Nothing else in
the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
