"""Preparation of text corpora for language-model training.

Every module holds one operator over a ``documents(doc_id, text)`` table, plus the thin
job of ``(spark, folder)`` that applies it to a stored corpus. The operators read whole
texts, keep each task's memory bounded by its batch rather than by the largest group, and
cut lineage only through the session's shared checkpoint folder.
"""
