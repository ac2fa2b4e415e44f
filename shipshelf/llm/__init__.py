"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

The operators take DataFrames of documents, with an integer ``doc_id`` and a ``text`` column, and return DataFrames.
``jobs`` applies them to the tables in a source folder.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need NumPy and PyArrow but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
