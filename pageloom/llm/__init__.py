"""Operators that turn raw text into training data for language models.

Nothing else in the library imports this package. Its code is pickled by value and shipped with each
task, so executors need the third-party dependencies but not an installed copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
