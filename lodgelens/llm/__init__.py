"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with the columns ``doc_id`` and ``text``. Operators read only the columns
they reference, so additional columns with any name are allowed.
"""

from pyspark import cloudpickle

import lodgelens

# Pickle functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(lodgelens)
