"""Preparation of training text: filtering, deduplication, scanning, tokenizing, packing and search.

Each module holds one operator with its general interface, followed by a job
of `(spark, folder)` that applies it to a whole table.  Functions that run in
Python tasks are sent to the executors by value, so the package need not be
installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
