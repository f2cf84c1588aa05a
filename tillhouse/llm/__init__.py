"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library depends on this package. See the package's ``README.md`` for details on each operator.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need NumPy and PyArrow installed but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
