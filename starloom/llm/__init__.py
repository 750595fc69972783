"""Text preprocessing for language model training: filtering, deduplication, mixing, scoring and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They scan it more than once,
so it should be materialized. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
