"""Operators that prepare a text corpus for training a language model.

Every operator takes DataFrames with configurable column names, and ``jobs`` applies them to the
tables in a data directory. All operators follow these conventions:

- Null text is treated as empty, long texts are never truncated, and empty input produces an empty
  result with the usual schema.
- Other columns pass through. An output column overwrites an input column of the same name, and the
  ``drop_*`` functions preserve the input columns.
- Results are independent of input partitioning, so task retries produce the same rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
