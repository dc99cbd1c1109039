"""Prepare a text corpus for language model training: filtering, deduplication, tokenization and packaging.

Document tables have ``doc_id`` and ``text`` columns. As in the rest of the library, rows with the same ID are
treated as duplicates. Other columns are never read, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
