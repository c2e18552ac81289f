"""Operators that prepare text for language-model training.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables of a folder. Functions that run inside Spark tasks travel with the job,
so executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
