"""Operators that turn a text corpus into training data for language models.

Documents are rows with a bigint `doc_id` and a string `text`; pages have `url` and `html`. Unless
an operator documents otherwise:

- Null text is treated as an empty string, and text is never truncated, regardless of length.
- Every input row produces a result, including duplicate rows and rows with null ids. Empty input
  gives empty output.
- Other columns pass through unchanged, unless overwritten by an output column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
