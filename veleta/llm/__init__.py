"""Operators that turn a raw text corpus into training data.

All operators follow the same conventions. Null text is treated as an empty string. IDs may be null
or duplicated, and each row is treated as a separate document. Output columns replace input columns
of the same name, and no other name collisions can occur. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
