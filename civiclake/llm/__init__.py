"""Operators that prepare text, conversations and embeddings for training language models.

The subpackage is pickled by value, so executors need its third-party dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
