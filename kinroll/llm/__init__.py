"""Operators that prepare a text corpus for training a language model.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

- null text is treated as empty, invalid UTF-8 bytes are read as U+FFFD, and text is never truncated;
- empty input produces an empty result with the usual schema;
- operators that add columns return every row, including duplicates and rows with a null id, and preserve the
  other columns; an input column with the same name as an added column is overwritten;
- results do not depend on partitioning, and all randomness is hash-based, so task retries are deterministic.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
