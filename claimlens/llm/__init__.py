"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and packing.

Nothing else in the library imports this package. README.md in this folder describes the operators.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
