"""Operators that prepare a text corpus for training a language model.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Reports have one row per input row, and empty input produces empty output.
- Rows are identified by the composite key of ``doc_id`` and text. A null ``doc_id`` sorts last.
- Extra columns may have any name. Reports drop them, and filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so the library need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
