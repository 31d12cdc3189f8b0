"""Spark jobs for processing and analysing crawled pages, payloads and documents.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources`` readers and
writers, ``jobs`` and ``streaming`` the stateful batch and streaming jobs, and ``plans`` the named queries.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Python helpers that run inside tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
