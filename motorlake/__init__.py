"""A bronze, silver and gold warehouse for motor insurance data, built on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run in Python workers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
