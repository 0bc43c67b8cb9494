"""Prepare a text corpus for language-model training: extraction, filtering, deduplication, mixing and output.

*Documents* are rows with an integer ``doc_id`` and a ``text`` column. Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its code ships with each task and executors need only its dependencies.
# This does not apply to broadcast variables, so they must hold plain data.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
