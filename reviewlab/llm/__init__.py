"""Corpus preparation for language-model training: cleaning, deduplication, scoring, privacy and packing.

Every operator takes a table of documents with the columns ``doc_id`` and
``text`` (some also ``lang`` or ``source``) and ignores or passes through any
other column. Functions ending in ``_job`` read their tables from a folder.
"""
