"""Operators that prepare large text collections for training language models.

The functions that run in Python workers travel to the executors by value, so executors need
neither this package nor its path.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
