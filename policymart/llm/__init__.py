"""Text corpus preparation for language-model training: filtering, deduplication and tokenization.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``. Any other columns,
regardless of name, are ignored or passed through unchanged by operators that return documents.
"""

import sys

from pyspark import cloudpickle

# Serialize the code with each task so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
