"""Operators that prepare training text for language models.

Each module holds one operator as functions from DataFrame to DataFrame and
a query that runs it over the landed tables.  Functions that run inside
Spark's Python workers are pickled by value, so executors need numpy and
pyarrow but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
