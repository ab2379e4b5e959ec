"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Text operators read the columns ``doc_id`` and ``text``; vector operators read ``vec_id`` and ``embedding``. Task code
is pickled by value, so executors need this subpackage's dependencies installed but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
