"""Corpus preparation for language model training: filtering, deduplication, mixing and tokenisation.

Operators read ``doc_id`` and ``text`` from a documents table, or ``page_id``, ``url``
and ``html`` from a pages table. Nothing else in the library depends on this subpackage.
"""
