"""Prepare text corpora for language model training: filter, deduplicate, mix, shard and encode."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
