"""Prepare text corpora for language model training: filtering, deduplication and tokenization.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. No other
columns are read, so extra columns may have any name. Null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
