"""Railway punctuality analytics and delay forecasting on PySpark.

``functions`` holds column expressions, ``sources`` reads and writes tables, ``operators`` transforms DataFrames and
``models`` trains models on them. ``plans`` and ``streaming`` combine these into jobs that take a SparkSession and a
data directory.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value the few Python functions that run in tasks, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
