"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenization.

Unless documented otherwise, operators take a DataFrame with ``doc_id`` and ``text`` columns.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
