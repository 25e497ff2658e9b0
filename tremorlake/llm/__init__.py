"""Text preprocessing for LLM training: scoring, filtering, deduplication, mixing and sharding.

Unless documented otherwise, operators take a DataFrame with an integer `doc_id` and a string
`text`. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
