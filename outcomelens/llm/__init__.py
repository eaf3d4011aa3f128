"""Operators that turn a raw text corpus into language-model training data.

Nothing else in the library imports this package. Code that runs inside tasks is pickled by
value, so executors need only NumPy, PyArrow and zstandard.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
