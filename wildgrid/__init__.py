"""Habitat suitability and land-impact analytics on Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``models``
the ML models, ``sources`` the readers and writers, and ``plans`` and ``streaming`` the jobs
that compose them.
"""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy kernels by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
