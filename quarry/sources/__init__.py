"""Readers for the landing table, archive lines and archive files.

The function that unpacks files runs in Spark's Python workers.  It is sent to
them with the task, so executors need no copy of this package.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
