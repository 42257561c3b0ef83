"""Operators for preparing language-model training data.

Their Python code travels to the executors with each job, so the package needs no installation
there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
