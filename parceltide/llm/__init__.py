"""Operators that turn raw pages and documents into training data for language models.

Nothing else in the library imports this subpackage. Its task code is pickled by value, so
executors need NumPy, PyArrow, xxhash and tokenizers, but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
