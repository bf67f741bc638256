"""Agro-climate feature tables, reports and crop models on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
