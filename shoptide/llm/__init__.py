"""Text preprocessing for LLM training: filtering, deduplication, scanning, mixing and chat formatting.

Documents are rows with an integer ``doc_id`` and a ``text``. Words are delimited by ASCII whitespace, and a null
text has no words. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
