"""Operators that turn raw pages and documents into training data for language models.

Unless documented otherwise, an operator reads only the columns it specifies, so other columns may
have any name. Null text is treated as an empty string, rows with a null id are dropped, and empty
input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
