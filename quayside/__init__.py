"""quayside: Spark-native jobs for port news monitoring, coded events, marketing marts,
hospital cohort analysis, procurement screening and text retrieval.

Every job is a function from DataFrames (or a table folder) to a DataFrame, written with
Spark's DataFrame API so that Catalyst plans it and the work scales with the cluster.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

__all__ = ["__version__"]

__version__ = "0.1.0"

# Functions of this package that run inside Python workers (Arrow-batched helpers) are
# shipped by value, so executors do not need the package installed.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])
