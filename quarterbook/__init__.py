"""Spark jobs for the quarterly expense filings of Brazilian health-plan operators.

``functions`` holds column expressions, ``operators`` and ``models`` hold DataFrame
transformations, ``sources`` reads and writes files, and ``plans`` and ``streaming`` wire those into
runnable jobs. ``core`` provides the scalable join, sort and storage utilities they all share.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
