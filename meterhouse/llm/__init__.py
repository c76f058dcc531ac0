"""Text preprocessing for LLM training: deduplication, filtering, scoring and token files.

Operators take documents with an integer ``doc_id`` and a ``text``, and share these conventions:

* Null text is treated as empty, and texts are always processed in full.
* A *report* has one row per input row, including duplicates. It contains only ``doc_id`` and the
  operator's output columns, so other input columns cannot cause name collisions.
* A *filter* (``drop_...``, ``remove_...``) returns exactly the input columns.
* An empty input produces an empty result with the usual schema.
"""
