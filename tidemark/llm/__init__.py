"""Preparing text corpora for language model training: operators over document tables.

Every operator takes a DataFrame with ``doc_id`` and ``text`` columns and
returns a DataFrame; :mod:`tidemark.llm.jobs` holds ready-made jobs over a
folder of landed tables.
"""
