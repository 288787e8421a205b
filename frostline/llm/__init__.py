"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this subpackage. Each module defines one DataFrame
operator, followed by a job that applies it to a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
