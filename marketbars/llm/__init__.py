"""Preparing text corpora for language-model training, at corpus scale.

Every operator takes a documents table with ``doc_id`` and ``text`` columns
(other columns are ignored or carried) and returns a DataFrame. Tables that
several steps read are written to the session's shared checkpoint folder.
"""
