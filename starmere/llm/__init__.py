"""Text corpus preparation for language model training: filtering, deduplication, scoring and mixing.

Document operators take a DataFrame with `doc_id` and `text` columns. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need NumPy, PyArrow and xxhash installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
