"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame of documents (by default columns ``doc_id`` and ``text``)
and returns a DataFrame. ``jobs`` has one ``(spark, root)`` callable per operator.
"""
