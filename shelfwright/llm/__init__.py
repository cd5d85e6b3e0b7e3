"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame with a `text` column and returns one row per input row: the columns named in `keep`
(`doc_id` by default), followed by its result columns. Clustering does the same for vectors. For all operators:

- Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Texts are never truncated.
- IDs are passed through unchanged. Rows with null or duplicate IDs are processed by their own text like any other row.
- Columns not in `keep` are ignored, regardless of name. A result column overwrites a kept column of the same name.
- Empty input produces empty output.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with the tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
