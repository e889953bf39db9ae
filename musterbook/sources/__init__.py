"""Readers and writers for report tables, manual rules, uploads, CSV files and stored tables."""

from pyspark import cloudpickle

import musterbook

# Pickle the few executor-side functions by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(musterbook)
