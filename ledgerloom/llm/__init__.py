"""Text preprocessing for language model training: filtering, deduplication, tokenisation, packing and sharding.

Documents are rows with an integer `doc_id` and a string `text`. Unless documented otherwise, an
operator returns every input row, including duplicates, with its output columns added. An input column of the
same name is replaced and all others pass through. Null text is treated as an empty string, invalid UTF-8
bytes are decoded as U+FFFD, and empty input produces empty output.

Texts are never truncated. Each task processes texts in small batches, and long texts one passage at a
time, so memory usage is a small multiple of the longest text regardless of partition size.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
