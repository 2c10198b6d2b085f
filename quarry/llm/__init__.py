"""Operators that prepare text corpora for training language models.

Functions that run inside Spark's Python workers are sent to them with the
task, so executors need no copy of this package.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
