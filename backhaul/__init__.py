"""Batch and streaming Spark jobs for processing application backend data."""

import sys

from pyspark import cloudpickle

# Pickle the Python helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
