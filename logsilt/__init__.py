"""Spark jobs that archive broker logs to a data lake exactly once, and audit and maintain the archive."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
