"""Operators that prepare training data for language models. Nothing else in the library imports this package."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code is serialized with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
