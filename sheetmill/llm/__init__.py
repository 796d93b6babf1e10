"""Operators that prepare a text corpus for training language models.

They take DataFrames with an integer ``doc_id`` column and a ``text`` column. :mod:`sheetmill.llm.jobs`
applies each operator to the tables in a data directory. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
