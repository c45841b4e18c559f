"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column:

- ``html_extraction``: main content extraction from web pages.
- ``quality``, ``licenses``, ``pii``: quality scoring, and license and PII screening.
- ``exact_dedup``, ``line_dedup``, ``simhash``, ``syncmers``: exact and fuzzy deduplication.
- ``mixing``, ``packing``: source mixing and sequence packing.

``queries`` applies each operator to a directory of tables. Nothing else in the library imports
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
