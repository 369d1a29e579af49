"""Prepare mirrored text for training language models: extract, filter, deduplicate, tokenize.

Operators select only the columns they need, usually ``doc_id`` and ``text``, to avoid name
collisions with internal columns. Those that filter or rewrite documents pass all columns through.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
