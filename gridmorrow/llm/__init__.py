"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this subpackage. Its task code is pickled by value, so
executors need NumPy, pandas, PyArrow, xxhash, tiktoken and tokenizers, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
