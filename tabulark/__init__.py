"""Profiling, recommendation, model training and model explanation jobs for Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need NumPy, pandas and PyArrow installed but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
