"""Prepare text corpora for language-model training: filtering, deduplication and packing.

Operators take a DataFrame with ``doc_id`` and ``text``. Rows that share an id are usually
duplicates, but each keeps its own text if they differ. Other columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
