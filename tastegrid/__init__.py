"""Neighbourhood-aware restaurant recommendation on Spark.

``sources`` reads and writes tables, ``functions`` provides column expressions, ``operators`` provides DataFrame
transformations, and ``plans`` and ``streaming`` compose them into batch and streaming jobs. ``kernels`` contains the
dense linear algebra that operators run inside their tasks.
"""

import sys

from pyspark import cloudpickle

from tastegrid.errors import InputError
from tastegrid.session import build_session
from tastegrid.settings import TrainingSettings
from tastegrid.sources.dataset import Dataset, ReviewRules

__all__ = ["Dataset", "InputError", "ReviewRules", "TrainingSettings", "build_session"]
__version__ = "0.1.0"

# Pickle this package by value in task closures, so executors only need NumPy and PyArrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
