"""Tagtide: load, store, query and analyse tagged time series with Spark.

Most functions take and return a *points* DataFrame with this schema:

``metric``      name of the measured quantity
``tags``        map of tag names to values; a metric and its full tag set identify a *series*
``series_key``  the tags as canonical JSON, because Spark cannot join or sort on a map
``ts``          measurement timestamp, with millisecond precision
``value``       measured value, as a double

A points DataFrame has one row per series and timestamp. Raw *writes* may contain duplicates or
overwrites; :func:`tagtide.operators.settle.deduplicate_writes` converts them to points.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package's UDFs by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
