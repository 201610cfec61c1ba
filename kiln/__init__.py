"""kiln: web-log, key-value, streaming, statistics, ML and monitoring-log jobs on Spark.

Every job is a function from DataFrames to a DataFrame, planned by Catalyst in the
caller's session. ``kiln.plans`` binds the jobs to Parquet tables in a folder.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Ship kiln's Python code (Arrow kernels, small helpers) with each task, so that
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
