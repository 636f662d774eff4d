"""Prepare text corpora for language model training: filtering, deduplication, mixing and search.

All operators take and return DataFrames and follow the same conventions. Other input columns pass
through regardless of their names, except that an output column replaces one of the same name. Texts
are never truncated. An empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so the library need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
