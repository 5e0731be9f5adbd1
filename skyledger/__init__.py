"""skyledger: a Spark-native weather ingestion and reporting library.

Landed weather API documents are validated and flattened into typed readings,
merged into a city dimension (latest load wins) and an append-only fact table
(first load wins), and turned into analytics, training text and daily reports,
all with the DataFrame, Spark SQL and Structured Streaming APIs.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    # Ship this package's functions (pandas UDFs, stateful stream handlers) by
    # value, so executors need not have the package installed.
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except ImportError:
    pass
