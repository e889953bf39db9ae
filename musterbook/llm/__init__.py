"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Operators that add columns
preserve existing ones, overwriting only on a name collision. Operators that return a new table ignore extra
columns. Empty input produces empty output. Each operator documents how it handles nulls, ties and duplicate rows.

Nothing else in the library depends on this package.
"""

from pyspark import cloudpickle

import musterbook

# Pickle task functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(musterbook)
