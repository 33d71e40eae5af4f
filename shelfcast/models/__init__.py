"""Per-series and global models that are fitted and applied with Spark.

Functions that run inside tasks are pickled by value, so executors need NumPy and PyArrow but do not
need this package installed.
"""

from pyspark import cloudpickle

import shelfcast

cloudpickle.register_pickle_by_value(shelfcast)
