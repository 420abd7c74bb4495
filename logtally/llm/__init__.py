"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface;
:mod:`logtally.llm.queries` applies them to the corpus tables of a data folder.
"""
