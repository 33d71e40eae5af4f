"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

- null text is treated as empty, and texts are never truncated;
- rows with a null ``doc_id`` cannot be referenced and are dropped;
- an operator reads only the columns it names, so other columns cannot collide with its own;
- empty input produces empty output;
- text offsets are zero-based and count code points, and span ends are exclusive;
- results are independent of row order and partitioning.

Functions that run inside tasks are pickled by value, so this package need not be installed on executors.
"""

from pyspark import cloudpickle

import shelfcast

cloudpickle.register_pickle_by_value(shelfcast)
