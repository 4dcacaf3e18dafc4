"""Training-data operators: language, quality, near-duplicates, personal data, mixing, packing and more.

Each module holds one operator over DataFrames with its own interface;
``jobs`` runs them over a folder of tables. Functions that run inside tasks
are sent with the task, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
