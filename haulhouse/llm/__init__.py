"""Text corpus preparation for language model training. See README.md in this directory for the operators."""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
