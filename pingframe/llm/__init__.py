"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so that it need not be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
