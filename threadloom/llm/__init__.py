"""Operators that turn a raw corpus into training data for language models.

They take DataFrames of documents (`doc_id`, `text`) or embeddings (`vec_id`, `embedding`). Nothing
else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
