"""Operators that prepare text corpora for language-model training: near
duplicates, language identification, personal data, secrets, licences,
benchmark leaks, URL lists and mixing. Each takes DataFrames and returns
DataFrames; ``jobs`` runs them over a folder of tables."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so workers need not have
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
