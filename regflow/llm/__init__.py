"""Operators for preparing language-model training data as Spark jobs.

Each module holds one operator with a general interface; ``jobs`` applies them to a folder of
tables. Documents are rows with an id and a text, and every operator reads whole texts.
"""

import sys

from pyspark import cloudpickle

# Functions travel to the executors with their job, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
