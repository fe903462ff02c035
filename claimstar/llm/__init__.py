"""Prepare text corpora for language-model training: filtering, deduplication, scrubbing, tokenization and sharding.

Every operator reads the `doc_id` and `text` columns and ignores all others, regardless of name. Null text is treated
as an empty string. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
