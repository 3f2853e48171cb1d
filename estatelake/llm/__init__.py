"""Operators and jobs that prepare text corpora for language-model training.

Each module holds one operator as a function from DataFrame to DataFrame;
``jobs`` applies them to the landed document and page tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors by value, so they run
# where the package is installed on the driver only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
