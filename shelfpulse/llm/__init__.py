"""Text corpus preprocessing for language model training. Not used by the rest of the library.

Operators expect an integer ``doc_id`` column and a ``text`` column, and do not modify other columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy, Arrow and xxhash but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
