"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``. Each id should identify one text; each
operator documents how it handles duplicate ids. Operators that add columns preserve the input columns, overwriting any
with the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
