"""Prepare a text corpus for language model training: filter, deduplicate, pseudonymise, count, pack and shard.

The operators take a DataFrame of documents with an integer `doc_id` and a `text` column, and share these conventions:

- Null text is treated as empty. Text is never truncated.
- Documents are ordered by `doc_id`, nulls last, with a hash of the text as the tie-breaker.
- Rows with the same id and text are duplicates of one document and get the same result.
- Other columns are passed through. A result column replaces an input column of the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
