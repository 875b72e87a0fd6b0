"""Operators that turn a raw corpus into training data for language models.

Unless documented otherwise, operators take DataFrames with an integer ``doc_id`` column and a ``text`` column.
Operators that add columns overwrite any with the same name and preserve the rest. Several scan their input more than
once, so pass a materialized table or a deterministic DataFrame.

``jobs`` applies each operator to the tables in a data folder.
"""
