"""Operators that turn a raw text corpus into training data for language models.

They read ``doc_id`` (an integer) and ``text`` and ignore all other columns. Code that runs in
Python tasks is pickled by value, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
