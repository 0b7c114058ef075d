"""Operators that prepare text corpora for training language models.

Unless documented otherwise, every operator follows these conventions:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Words are delimited by ASCII whitespace.
- Each input row produces one output row, including duplicates and rows with a null id.
- Extra columns pass through, but are overwritten if they share a name with an output column.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
