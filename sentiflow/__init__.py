"""sentiflow: sentiment analytics on Spark.

A library of DataFrame operations for short social-media texts: corpus cleaning and
profiling, subword vocabularies, a bag-of-words sentiment model, a Structured
Streaming message flow, and the quality checks, dead-letter handling and monitoring
metrics that sit around it.  Every job is expressed with the DataFrame API so that
Catalyst plans it and executors do the work.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions that run on executors (pandas UDFs, stateful stream functions) are
# shipped by value, so workers need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
