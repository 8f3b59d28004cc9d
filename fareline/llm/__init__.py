"""Text corpus preparation for language-model training: filtering, deduplication, mixing, formatting and sharding.

The operators take DataFrames with a `text` column and, where documented, a bigint `doc_id` and a `source`. Those
that return input rows preserve the other columns, overwriting any that share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
