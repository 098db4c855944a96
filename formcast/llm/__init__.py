"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this subpackage. Its task code is pickled by value, so executors
need the third-party libraries but no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
