"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the stage before kept and returns what it
keeps, with the columns of ``documents`` and their own values, whatever they
are called; the last one returns the sequences.  An empty table passes through.
Stages are written as Parquet and read again, so each can be resumed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from civicgrid.llm import jobs, language, packing, personal_data, simhash, substrings
from civicgrid.llm.shipping import ship
from civicgrid.session import materialize


def apart(docs: DataFrame, *added: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with columns named like ``added`` renamed, and its own columns as they are to be returned."""
    renamed = {c: f"__own_{c}" for c in docs.columns if c.lower() in added}
    return docs.withColumnsRenamed(renamed), [F.col(renamed.get(c, c)).alias(c) for c in docs.columns]


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that have a language; null texts and those without any letter go."""
    ship(spark)
    docs, own = apart(docs, "lang_pred", "score")
    found = language.with_language(docs, language.fit(docs.select("doc_id", "text", "lang")))
    return found.where(found["lang_pred"] != language.UNKNOWN).select(own)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates; empty and null texts are one group."""
    ship(spark)
    return simhash.drop_near_duplicates(docs, shingle=4, max_bits=4)


def fresh_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 13 words and more that an earlier document holds; documents left empty go."""
    ship(spark)
    docs, own = apart(docs, "n_words", "n_removed")
    kept = substrings.remove_repeats(docs, width=13)
    return kept.where("n_removed = 0 or n_removed < n_words").select(own)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind; null texts stay null."""
    ship(spark)
    return personal_data.mask(docs).select(docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    ship(spark)
    return packing.pack(docs, jobs.tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("repeated passages", fresh_passages),
    ("personal data", without_personal_data),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = jobs.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
