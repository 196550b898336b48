"""Operators for preparing language-model training data.

Functions that run inside Python workers are sent to the executors with each job, so a cluster
needs no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
