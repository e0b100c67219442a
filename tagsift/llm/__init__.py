"""Operators for preparing text corpora that language models are trained on.

Functions here that run inside tasks are shipped to executors by value, so an
executor needs numpy, pandas and the text libraries, but not this package.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
