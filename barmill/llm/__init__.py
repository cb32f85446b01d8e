"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, operators take documents as rows with `doc_id` and `text`. Null text is
treated as empty, rows without an id are dropped, other columns are ignored regardless of their
names, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
