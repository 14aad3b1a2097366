"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this subpackage. Its code is pickled by value and shipped with each task,
so executors need its third-party dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
