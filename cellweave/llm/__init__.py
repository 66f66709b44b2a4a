"""Text corpus preparation for language-model training: filtering, deduplication and packing.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. All operators
handle edge cases the same way:

- Null text is treated as an empty string, and texts are never truncated.
- Every input row is processed, including duplicate rows and rows with a null ``doc_id``.
- Other columns are ignored, whatever their names, unless listed in ``keep`` to be passed through.
  Any name is allowed. A name that collides with an output column is prefixed with ``input_``.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
