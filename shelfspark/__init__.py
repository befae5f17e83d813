"""Spark-native pipeline for book-catalogue scrape data.

Pages fetched from a catalogue are turned into listing records, landed as
date-partitioned NDJSON, curated into rating-band-partitioned Parquet and
answered by ranking, summary and data-quality queries.  Everything runs as
DataFrame / SQL / Structured Streaming jobs; the only Python that runs on
executors is the HTML card extractor.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run on executors (the HTML extractor, the title normaliser)
# are pickled by value, so Python workers need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
