"""Preparation of text for language-model training.

Each module is one operator on DataFrames: quality scoring, secret scans, web
archives, token counts, URL filters, near-duplicate and exact duplicate
removal, benchmark decontamination, sub-word encoding and removal of repeated
passages. ``queries`` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their task, so executors
# need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
