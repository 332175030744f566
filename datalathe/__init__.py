"""Applied data science on Spark: cleaning, statistics, forecasting, segmentation, images, text and retrieval."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle batch functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
