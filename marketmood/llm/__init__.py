"""Operators that prepare text and embedding corpora for model training.

Each module holds one operator over a DataFrame; ``queries`` applies them to
whole landed tables. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Python workers get this package's functions with the task, so they need no install of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
