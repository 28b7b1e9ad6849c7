"""Operators that prepare text collections for training language models.

Each module holds one operator on DataFrames; `jobs` applies them to stored
tables. Executors get the functions of this package with the task, so they
need no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
