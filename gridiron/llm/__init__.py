"""Operators for preparing language-model training text.

Every operator takes and returns Spark DataFrames.  Work on texts runs in
Arrow batches inside Spark tasks; joins, groupings and orderings are Spark's.
Nothing outside this subpackage imports it.
"""
