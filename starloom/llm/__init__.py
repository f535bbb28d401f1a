"""Preparation of language-model training data: web archives, chat formatting,
URL filters, source mixing, near-duplicate detection, packing, licence scans,
quality rules and toxicity scores, each as Spark jobs over whole tables."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
