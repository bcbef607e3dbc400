"""Prepare text for language model training: filter, deduplicate, mix, count and pack."""

from pyspark import cloudpickle

import playmart

# Serialize the package's code with each task, so executors don't need it installed.
cloudpickle.register_pickle_by_value(playmart)
