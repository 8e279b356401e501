"""pickwise: purchase-based product recommendations on Spark.

Batch and streaming jobs share DataFrame-to-DataFrame building blocks:

* ``sources``    – project tables, observation files, line streams, keyed tables
* ``functions``  – column expressions (line parsing, vectors, hashing, text)
* ``operators``  – observations, scoring, top-K, factor solves, evaluation
* ``streaming``  – micro-batch runners, upserts, windows and keyed state
* ``plans``      – end-to-end jobs over a folder of tables
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the package's Python functions (pandas UDF bodies) to executors by
# value, so workers need no installed copy of pickwise.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
