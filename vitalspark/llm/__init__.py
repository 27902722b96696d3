"""Operators that prepare a text corpus for language model training.

Documents have the columns ``doc_id`` and ``text``. Unless documented otherwise, an operator returns
every input row with its result columns added. Null text is treated as empty, null and duplicate IDs
get no special handling, result columns overwrite input columns of the same name, and empty input
produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
