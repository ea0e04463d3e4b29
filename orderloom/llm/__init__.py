"""Text corpus preprocessing for language-model training.

Operators take DataFrames with a ``text`` column, plus ``doc_id``, ``source`` or ``lang`` where
documented. Other columns pass through unless overwritten by an output column of the same name. Null
text is treated as empty, and a word is a run of characters other than ASCII whitespace. Empty input
produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
