"""Text corpus preprocessing for language model training: filtering, deduplication, scanning and tokenization.

Operators take a DataFrame of documents with the columns ``doc_id`` and ``text``. Nothing else in the library depends
on this subpackage.
"""
