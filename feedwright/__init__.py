"""Turn raw feeds into typed, validated Spark tables, keeping bad records as data."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few helpers that run in Python workers are serialized with their tasks.
# The package then only has to be installed where the job is submitted.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
