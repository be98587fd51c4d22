"""Train, evaluate and serve linear text classifiers for news articles on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the Arrow helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
