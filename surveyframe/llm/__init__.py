"""Preparing text corpora for language models.

Each module holds one operation on tables of documents, pages or vectors, and a
function of ``(spark, base_dir)`` that runs it over the tables stored in
``base_dir``.  Nothing else in the library imports this package.
"""
