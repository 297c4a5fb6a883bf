"""Text preprocessing for LLMs: filtering, deduplication, tokenization, packing and search.

Document operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented
otherwise, they preserve all input rows and columns and add their own, overwriting input columns of
the same name. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
