"""Operators that prepare text, chats and embeddings for language model training.

Documents are rows with an integer `doc_id` and a `text`. Unless an operator states otherwise:

* Rows with a null ID are dropped. Rows are deduplicated by ID, keeping the maximum text.
* Null text is treated as empty, and text is never truncated.
* Other columns are ignored, regardless of their names.
* Empty input produces an empty result with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle the few task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
