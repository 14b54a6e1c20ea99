"""Corpus preparation for language model training: filtering, deduplication, privacy and data mixing.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Null text is treated as empty,
and text is never truncated. Other columns may have any name: they are ignored or passed through, except that a
column with the same name as an output column is overwritten. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
