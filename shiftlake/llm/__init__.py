"""Operators that prepare a text corpus for language-model training.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Ship this package's functions to executors by value, so a cluster needs no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
