"""Corpus preprocessing for LLM training: filtering, deduplication, mixing and tokenization.

Operators read the columns named in their docstrings and ignore all others. Intermediate results
are written to shared storage, so losing an executor only reruns that executor's tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
