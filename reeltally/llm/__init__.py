"""Prepare text corpora for language models: archive, clean, deduplicate, tokenize and shard.

Nothing else in the library depends on this subpackage. Its task code is pickled by value and shipped
with each job, so executors need the third-party libraries installed but not ``reeltally``.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
