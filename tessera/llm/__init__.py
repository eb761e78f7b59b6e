"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns one; ``jobs`` applies them to the tables of a
data folder. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Ship this package's functions to Python workers by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
