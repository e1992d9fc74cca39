"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames. Texts are handled whole, nulls
count as empty texts, and intermediate tables that are read more than once are
written to the shared folder named by ``spark.checkpoint.dir``.
"""
