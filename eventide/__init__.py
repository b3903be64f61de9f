"""Event analytics on Spark: rolling aggregates, windows, late data, keyed alerts and timers, event
patterns, payment reconciliation, user functions, and readers and writers for files, topics and
databases, written as DataFrame, Spark SQL and Structured Streaming jobs."""

import sys as _sys

try:
    # Ship the library's own functions to Python workers by value, so executors need not have the
    # package on their path.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except Exception:
    pass
