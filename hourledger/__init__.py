"""Validated ingestion of timekeeping feeds, monthly payroll reports and invoicing on Spark."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
