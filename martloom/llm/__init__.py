"""Text corpus preparation for language-model training: scoring, filtering, deduplication and packing.

The operators take a DataFrame with ``doc_id`` and ``text`` columns and share these conventions:

- Null text is treated as empty. A null ``doc_id`` is a valid id and sorts last when breaking ties.
- A document is identified by its ``doc_id`` and text. Duplicate rows are the same document and each
  receives its result; rows with the same id but different text are different documents.
- Other columns, regardless of name, are ignored by reports and passed through by filters.
- Empty input produces empty output, and text is never truncated when read.
"""

from martloom.session import register_pickle_by_value

register_pickle_by_value(__name__)
