"""Text corpus preprocessing for language model training.

Documents have the columns ``doc_id`` and ``text``. Unless an operator documents otherwise:

- null text is treated as empty, and texts of any length are processed without truncation;
- a null id is treated like any other id, and each duplicate row gets its own result;
- empty input produces an empty result with the usual schema;
- extra columns may have any name. Reports drop them; filters and text transforms preserve them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
