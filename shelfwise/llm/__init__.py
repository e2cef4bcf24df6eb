"""Operators for preparing language-model training data."""

import sys

from pyspark import cloudpickle

# Send task functions to the executors by value, so that they need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
