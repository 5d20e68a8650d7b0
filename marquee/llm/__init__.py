"""Operators that prepare text corpora for training language models.

Each module holds one operator: near-duplicate vectors and documents, repeated
passages, toxicity, quality rules, main text of web pages, URL rules, byte-level
BPE, sequence packing and reply-ordered conversations. ``jobs`` applies them to
the tables of a folder. Functions that run inside Spark tasks are shipped with
the job, so executors need only the third-party libraries.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
