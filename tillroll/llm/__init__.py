"""Operators that prepare text, web pages and embeddings for model training.

Each module holds one operator with its own general interface, and the job
that applies it to a folder of tables. Nothing else in the library imports
this package.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions along, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
