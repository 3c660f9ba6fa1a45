"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over a table of documents (or web pages):
near duplicates, repeated passages and lines, benchmark leaks, quality and
language, tokenization and archive formats. ``queries`` applies them to a
folder of tables with production settings.
"""

import sys

from pyspark import cloudpickle

# Functions of this package run in Python workers that may not have it
# installed, so Spark ships them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
