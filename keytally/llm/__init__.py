"""Text preprocessing for LLM training: filtering, deduplication, redaction and tokenization.

Operators take a DataFrame of documents with ``doc_id`` and ``text``. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- other columns are never read, so they cannot cause name collisions;
- rows are processed independently, so duplicate rows give duplicate results and null IDs stay null;
- empty input produces an empty result with the usual output schema.
"""
