"""Operators for preparing training text: tokens, mixing, filtering, de-duplication, sharding."""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so executors need not have
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
