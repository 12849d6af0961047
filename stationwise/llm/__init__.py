"""Text corpus preparation for training: filtering, deduplication, mixing, tokenization and search.

A document table has an integer `doc_id`, a `text` column and any additional columns. All operators
handle edge cases as follows, unless their docstrings say otherwise:

- Null text is treated as an empty string, and an empty table produces an empty result.
- Ties between documents are broken by the lowest `doc_id`, with nulls last.
- Rows are processed independently, so duplicate input rows produce duplicate output rows.
- Additional columns pass through, unless an output column with the same name overwrites them.
- Each text is loaded in full. Task memory scales with the longest text, not with the table size.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
