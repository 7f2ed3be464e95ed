"""Spark jobs that build and maintain a product catalog from captured shop pages."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
