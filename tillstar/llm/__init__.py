"""Text preprocessing for language-model training: filtering, deduplication, mixing, scoring, packing and output.

Nothing else in the library depends on this package. Its tasks use NumPy and Arrow, and their code is pickled by value,
so executors need those libraries but do not need tillstar installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
