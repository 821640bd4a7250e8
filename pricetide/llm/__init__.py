"""Prepare text corpora for language model training: filtering, deduplication, scoring, mixing and formatting.

Document operators take a DataFrame with ``doc_id`` and ``text``, and handle edge cases consistently:

- Null text is treated as empty, and long texts are never truncated.
- Rows with a null id are dropped. Duplicate ids are resolved by keeping one row with the maximum text value.
- Extra columns are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need numpy and pyarrow but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
