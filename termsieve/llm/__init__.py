"""Operators that prepare a corpus of documents for training a language model.

A corpus is a DataFrame with ``doc_id bigint`` and ``text string``. Nothing else in the library
depends on this subpackage. It is pickled by value with each task, so executors do not need it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
