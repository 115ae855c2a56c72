"""Operators that prepare text corpora for language-model training.

Their code travels with the jobs, so executors need the libraries that it
imports but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
