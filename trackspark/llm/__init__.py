"""Text preparation for language-model training: cleaning, deduplication, mixing and formatting.

Nothing else in the library depends on this package. Its operators take a DataFrame of documents
with the columns ``doc_id`` and ``text``, and follow these rules unless documented otherwise:

- Each input row produces one output row, including duplicates and rows with a null id.
- Null text is treated as an empty string, and text is never truncated on read.
- Extra columns are passed through; any that share a name with an output column are overwritten.
- Empty input produces an empty result with the usual schema.
"""

from trackspark.functions.arrow import register_pickle_by_value

register_pickle_by_value(__name__)
