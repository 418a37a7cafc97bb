"""Operators that turn crawled pages and raw documents into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle these operators by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
