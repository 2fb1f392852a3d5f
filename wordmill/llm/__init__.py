"""Corpus preparation for language model training: filtering, deduplication and packing.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, null text is treated as empty, rows are processed independently even if their ids are
null or duplicated, empty input produces empty output, and an output column overwrites an input
column of the same name. Texts are always processed in full.
"""
