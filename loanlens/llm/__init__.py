"""Operators that prepare web documents, pages and vectors for training language models.

Each module holds one operator that takes DataFrames and parameters;
``queries`` applies them to the tables of a folder. Functions that run in
Python workers are shipped by value, so a cluster needs no installed copy of
this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
