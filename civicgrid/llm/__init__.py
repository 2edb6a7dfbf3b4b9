"""Preparation of text and embedding corpora for training language models.

Near-duplicate detection, repeated-passage removal, quality and language
scoring, personal-data detection, language-model scoring, tokenisation and
packing.  Every operator takes and returns Spark DataFrames, reads whole
texts, and treats a null text as stated in its docstring.  Words are runs of
characters other than the six ASCII white-space characters.
"""
