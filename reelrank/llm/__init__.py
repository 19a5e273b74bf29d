"""Text corpus preprocessing for language model training.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and need not be on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
