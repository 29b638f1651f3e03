"""Operators that prepare text for training language models.

Task-side Python of this package is shipped with the job, so executors need
no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
