"""Training data preparation for language models. See this package's README for the list of operators.

Operators read only the specified columns and ignore any others, regardless of name. Null text is treated as empty,
long text is never truncated, and empty input produces empty output. Each operator documents how it handles null
ids, duplicate rows and ties.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that, like the rest of the library, it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
