"""Preparing text corpora for language-model training.

Operators take DataFrames of documents or pages and return DataFrames;
``jobs`` applies them to tables in a folder. Nothing outside this subpackage
imports it.
"""
