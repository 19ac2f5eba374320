"""Operators for preparing language-model training data.

Each module holds one operator over a table of documents (`doc_id`, `text` and any
further columns) and the ready-to-run jobs of (spark, tables_folder) that use it.
Texts may be null, empty or very long, rows may repeat, and extra columns are ignored.
"""
