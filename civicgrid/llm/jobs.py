"""Corpus jobs over a folder of Parquet tables: ``documents``, ``labels`` and ``embeddings``.

Each job takes ``(spark, data_dir)``, reads whole tables and returns one row
per document, vector or piece.  Tokenizer files come from the folder that the
environment variable ``TOKENIZER_DIR`` names unless a job is given another.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from civicgrid.llm import bpe, embeddings, hmm, language, merge_tree, packing, quality, simhash, substrings, winnowing
from civicgrid.llm import personal_data as personal_data_spans
from civicgrid.llm.shipping import ship
from civicgrid.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    ship(spark)
    return spark.read.parquet(table_path(data_dir, table))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """The part, of so many, that a document's id falls into."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(read(spark, data_dir, "documents"), shingle=4, max_bits=4)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out of training."""
    labels = read(spark, data_dir, "labels").where(fold(3) != 1)
    scored = quality.score_quality(read(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that earlier documents' 13-word passages cover, and a digest of the rest."""
    kept = substrings.remove_repeats(read(spark, data_dir, "documents"), width=13)
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.encode(F.array_join(words, " "), "UTF-8"), 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens."""
    return packing.piece_digests(read(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json", tokenizers))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe.round_trip(read(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.tiktoken", tokenizers))


def word_encoded_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's ids in the lower-case word vocabulary, and of the text they decode to."""
    return merge_tree.round_trip(read(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json", tokenizers))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited copy and to the next document."""
    return winnowing.edited_fingerprints(read(spark, data_dir, "documents"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of the ids is held out of training."""
    docs = read(spark, data_dir, "documents")
    model = language.fit(docs.where(fold(5) != 0).select("doc_id", "text", "lang"))
    return language.with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding whose cosine with another is 0.9 or more."""
    return embeddings.near_duplicates(read(spark, data_dir, "embeddings"), threshold=0.9)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document; a seventh of the ids is held out of training."""
    scored = hmm.score(read(spark, data_dir, "documents"), learn=F.coalesce(fold(7) != 2, F.lit(True)))
    held_out = F.coalesce(fold(7) == 2, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of personal data in every document."""
    found = personal_data_spans.find(read(spark, data_dir, "documents").select("doc_id", "text"))
    counts = [F.regexp_count("base_spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
              for kind in personal_data_spans.KINDS]
    return found.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans")
