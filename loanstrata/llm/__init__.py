"""Operators that turn raw documents, web pages and embeddings into training data for language models.

Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only the library's dependencies, not the library itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
