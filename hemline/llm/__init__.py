"""Operators that prepare a text corpus for training language models.

They take DataFrames with ``doc_id`` and ``text``, and with ``lang`` or ``source`` where they say so. Unless
an operator states otherwise:

- a null text counts as empty, and bytes that are not UTF-8 count as U+FFFD;
- texts are processed whole, whatever their length;
- every input row gives one output row, also where rows or ids repeat or an id is null;
- an empty table gives an empty result with the usual columns;
- other columns never change a result, and a result column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need only the third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
