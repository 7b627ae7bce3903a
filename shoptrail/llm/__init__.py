"""Text preprocessing for language model training: filtering, deduplication, scoring, tokenization and packing."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with tasks and doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
