"""Text preprocessing for language model training: cleaning, deduplicating, counting, formatting and mixing.

A *document* is a row with an integer ``doc_id`` and a ``text``. Every operator reads only its documented
columns, so other columns may have any name, and returns an empty result for empty input.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need numpy and pyarrow but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
