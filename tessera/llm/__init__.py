"""Preparing text corpora for language-model training.

Each module holds one operator on document, page or transcript tables and a
``*_job(spark, tables_dir)`` function that applies it to a stored table.
Operators read only the columns they name, so further columns and their
names never matter, and every input row gets its result, null texts included.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
