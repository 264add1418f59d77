"""Text corpus preprocessing for language model training.

Every operator takes DataFrames and returns a DataFrame. Operators that add columns preserve all
input columns, except that a new column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
