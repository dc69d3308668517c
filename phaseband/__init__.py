"""Bandwidth prediction and three-phase fault detection on Apache Spark.

``functions`` builds Spark SQL expressions, ``operators`` transforms DataFrames, ``models`` trains
and applies models, ``sources`` reads and writes tables, and ``plans`` and ``streaming`` compose
them into batch and streaming jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle executor-side helpers by value, so executors need NumPy, pandas and PyArrow but do not
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
