"""Operators that prepare web text for training language models.

Each module holds one operator with a general interface, and a short function
of (spark, folder) that runs it over a whole table and reports its result.
Python code that runs inside tasks is shipped with each job, so executors
need the third-party packages but not this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
