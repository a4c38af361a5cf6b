"""Operators that prepare a text corpus for training language models.

Documents are rows with a ``doc_id`` and a ``text``. All operators treat null text as empty and null
ids as regular ids, process texts without truncation, and return no rows for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
