"""Corpus preparation for language model training: filtering, deduplication, mixing and packing.

Operators take a DataFrame with at least ``doc_id`` (an integer) and ``text``. Other columns are
ignored or passed through, regardless of their names. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
