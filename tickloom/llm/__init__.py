"""Operators that turn a text corpus into training data for language models.

A *document* is a row with an integer ``doc_id`` and a ``text``. Each operator reads only its documented columns,
so other columns can have any name. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
