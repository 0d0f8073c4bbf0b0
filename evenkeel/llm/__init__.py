"""Operators that prepare a text corpus for training a language model.

Every operator takes a DataFrame of documents with the columns ``doc_id`` (bigint) and ``text``.
Other columns are passed through or ignored, regardless of name. Null text is treated as empty, and
invalid UTF-8 bytes as U+FFFD. Each operator documents how it handles duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
