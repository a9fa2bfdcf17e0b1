"""Corpus preparation for language-model training.

Each module holds one operator over a table of documents or web pages; `jobs`
applies them with production parameters to the tables of one folder.  Nothing
else in the library depends on this subpackage.
"""
