"""Operators for preparing large text corpora: filtering, deduplication,
decontamination, tokenising, scoring, sharding and scanning."""

import sys

from pyspark import cloudpickle

# Functions travel to the executors with their code, so that nothing has to be
# installed there beyond the third-party packages.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
