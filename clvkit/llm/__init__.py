"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; ``queries``
applies the operators to the stored ``documents``, ``pages`` and ``benchmark``
tables.
"""
