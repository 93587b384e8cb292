"""Text corpus preparation for language model training: filtering, deduplication, decontamination and packing.

The operators take documents with an integer ``doc_id`` and a ``text``, and share these rules:

* A null text is treated as empty, and a null ``doc_id`` sorts last.
* Rows with the same id but different texts are distinct documents. Ordering ties are broken by a hash of the text.
* Rows with the same id and text get the same result.
* Other columns pass through unchanged, whatever their names, unless an output column of the same name replaces them.
* Texts are always read in full. A task's memory use scales with its longest text, not with the corpus.
* An empty input gives an empty result with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
