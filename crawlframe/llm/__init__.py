"""Operators that prepare large text collections for model training, each usable on any table with the named columns."""

import sys

from pyspark import cloudpickle

# Ship these modules' code inside their UDFs, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
