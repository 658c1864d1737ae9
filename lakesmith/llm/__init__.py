"""Operators that prepare text corpora for language-model training.

Each module holds one operator; :mod:`lakesmith.llm.jobs` applies them to the
tables of a folder.
"""
