"""Operators that turn a raw text corpus into training data for language models.

Operators read only their required columns, so extra columns can have any name. Functions that
filter documents preserve all input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
