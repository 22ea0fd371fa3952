"""Long-term trends in freshwater monitoring data, computed with Spark.

Jobs are defined in ``plans`` and ``streaming``. They are composed from ``sources`` (readers and
writers), ``operators`` (DataFrame transformations) and ``functions`` (Column expressions).
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few executor-side functions by value, so this package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
