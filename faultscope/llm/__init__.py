"""Operators that prepare text corpora for training language models.

Each takes a DataFrame and the names of its input columns. Other columns pass through,
except that an output column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
