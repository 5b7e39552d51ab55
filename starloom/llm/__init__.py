"""Operators that turn a raw text corpus into training data for language models.

Each text is processed in full by a single task, regardless of length. Results do not depend on row
order, and each operator documents how it handles nulls, ties and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
