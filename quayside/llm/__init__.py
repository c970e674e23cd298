"""Operators that turn web pages and raw documents into training data for language models.

Every operator reads only the specified columns, so other columns may have any name. IDs are
expected to be unique; each docstring describes how null or duplicate IDs are handled.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
