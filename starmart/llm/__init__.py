"""Preparation of text corpora for language models.

Each module holds one operator over a table of documents (or of embedding
vectors): personal-data detection, quality scoring, near-duplicate grouping,
benchmark decontamination, licence attribution, tokenisation, token storage,
language-model scoring, sharding and exact vector search.  Operators take and
return DataFrames and accept nulls, empty and very long texts, repeated rows
and empty tables.  Columns that an operator adds replace input columns of the
same name; all other columns pass through.
"""
