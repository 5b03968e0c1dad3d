"""Prepare text corpora for language-model training: score, filter, deduplicate, mix and pack.

Documents are rows with ``doc_id`` and ``text``. All operators treat null text as empty and process
each text in full, without truncation. The taxi warehouse does not depend on this package.
"""
