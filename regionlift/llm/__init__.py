"""Text preprocessing for language model training: filtering, deduplication, tokenisation, packing and search.

Nothing else in the library imports this package. `queries` applies its operators to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
