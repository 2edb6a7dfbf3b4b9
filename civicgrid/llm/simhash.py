"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A fingerprint holds one majority bit per bit position over the 64-bit hashes
of a text's word shingles.  Fingerprints that differ in few bits are linked,
and links are followed to components.

Finding the links takes two steps.  Fingerprints are cut into blocks; two that
differ in at most ``max_bits`` bits agree on all blocks but ``max_bits``, so
they meet in at least one cell that is named by the values of the agreeing
blocks.  Inside a cell, fingerprints are sorted by Gray rank, and a tree over
that order keeps in each node the bits that all its members share.  Two nodes
are compared by their shared bits; the differences found so far are handed
down, and a pair of nodes is dropped as soon as they exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, comb, log2

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from civicgrid.llm.links import connected_components, merge_labels
from civicgrid.session import materialize

#: Fingerprints in one cell of the candidate search; larger cells are split.
CELL = 4096
LEAF, FANOUT = 16, 8


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The 64-bit fingerprint of one text; 0 if it has no word or is null."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    if len(words) > shingle:
        starts, ends = starts[: 1 - shingle or None], ends[shingle - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], 42) for i, j in zip(starts.tolist(), ends.tolist())], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``(doc_id, text_hash, fingerprint)`` of every document as longs; equal texts have equal ``text_hash``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in batch["text"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "fingerprint": found})
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").mapInPandas(
        run, "doc_id long, text_hash long, fingerprint long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def linked_groups(codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes in Gray order, and for each the index of the first code of its group.

    Groups are the components of the links between distinct codes that differ
    in at most ``max_bits`` bits.
    """
    codes = codes[np.argsort(gray_rank(codes))]
    labels = np.arange(len(codes))
    levels = [(codes, np.full(len(codes), ~np.uint64(0)))]
    width = LEAF
    while len(levels[-1][0]) > 1:
        pattern, mask = levels[-1]
        at = np.arange(0, len(pattern), width)
        every, some = np.bitwise_and.reduceat(pattern, at), np.bitwise_or.reduceat(pattern, at)
        mask = np.bitwise_and.reduceat(mask, at) & ~(every ^ some)
        levels.append((every & mask, mask))
        width = FANOUT
    a, b = np.zeros(1, np.int64), np.zeros(1, np.int64)
    _descend(levels, len(levels) - 1, a, b, np.zeros(1, np.uint8), np.zeros(1, np.uint64), max_bits, labels)
    return codes, labels


def _descend(levels, level, a, b, apart, counted, max_bits, labels) -> None:
    """Compare the children of the node pairs ``(a, b)``; ``apart`` differences lie in the bits ``counted``."""
    if level == 0:
        merge_labels(labels, a, b)
        return
    width = LEAF if level == 1 else FANOUT
    pattern, mask = levels[level - 1]
    step = max(1, (1 << 19) // width ** 2)
    i, j = (x.ravel() for x in np.meshgrid(np.arange(width), np.arange(width), indexing="ij"))
    for at in range(0, len(a), step):
        part = slice(at, at + step)
        left, right = (a[part, None] * width + i).ravel(), (b[part, None] * width + j).ravel()
        up = np.repeat(np.arange(len(a))[part], width ** 2)
        keep = (left <= right) & (right < len(pattern)) if level > 1 else (left < right) & (right < len(pattern))
        left, right, up = left[keep], right[keep], up[keep]
        shared = mask[left] & mask[right]
        found = apart[up] + np.bitwise_count((pattern[left] ^ pattern[right]) & shared & ~counted[up])
        keep = found <= max_bits
        if keep.any():
            _descend(levels, level - 1, left[keep], right[keep], found[keep], shared[keep], max_bits, labels)


def cell_plan(n: int, max_bits: int) -> tuple[int, int]:
    """Blocks to cut a fingerprint into, and bits of a cell's name, for ``n`` distinct fingerprints."""
    need = max(0, ceil(log2(max(n, 1) / (CELL / 2))))
    blocks = max_bits + 1
    while (blocks - max_bits) * (64 // blocks) < need and comb(blocks + 1, max_bits) <= 500:
        blocks += 1
    return blocks, min(need, (blocks - max_bits) * (64 // blocks))


def fingerprint_links(codes: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``(a, b)`` that span every group of the distinct longs ``codes(code)``.

    Cells that hold more than ``CELL`` fingerprints are dealt out as pairs of
    parts, so that no task gets a whole hot cell and none of its links is lost.
    """
    blocks, bits = cell_plan(codes.count(), max_bits)
    width = 64 // blocks
    names = []
    for t, chosen in enumerate(combinations(range(blocks), blocks - max_bits)):
        name = F.lit(0).cast("long")
        for block in chosen:
            value = F.shiftrightunsigned("code", block * width).bitwiseAND(F.lit((1 << width) - 1))
            name = F.shiftleft(name, width).bitwiseOR(value)
        names.append(F.struct(F.lit(t).alias("t"), name.bitwiseAND(F.lit((1 << bits) - 1)).alias("cell")))
    cells = codes.select("code", F.inline(F.array(*names)))
    large = cells.groupBy("t", "cell").count().where(F.col("count") > CELL)
    parts = F.coalesce(F.ceil(F.col("count") / CELL), F.lit(1)).cast("int")
    dealt = (cells.join(large, ["t", "cell"], "left").withColumn("parts", parts)
             .withColumn("own", F.pmod(F.xxhash64("code"), "parts").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("t", "cell", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "code"))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        found, labels = linked_groups(group["code"].to_numpy(np.int64).view(np.uint64), max_bits)
        found, at = found.view(np.int64), np.flatnonzero(labels != np.arange(len(labels)))
        return pd.DataFrame({"a": found[at], "b": found[labels[at]]})
    return dealt.groupBy("t", "cell", "i", "j").applyInPandas(run, "a long, b long")


def grouped(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """``fingerprints`` of ``docs`` with ``root``, the code that names the group, and ``component_id``."""
    prints = materialize(fingerprints(docs, shingle), "fingerprints")
    codes = materialize(prints.groupBy(F.col("fingerprint").alias("code")).agg(F.min("doc_id").alias("first")), "codes")
    roots = connected_components(fingerprint_links(codes.select("code"), max_bits))
    rooted = codes.join(roots.withColumnRenamed("node", "code"), "code", "left").withColumn(
        "root", F.coalesce("root", "code"))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(named, "root").select(F.col("code").alias("fingerprint"), "root", "component_id"),
                       "fingerprint")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``fingerprint`` is 16 lowercase hex digits; ``component_id`` is the
    smallest ``doc_id`` reachable over fingerprints that differ in at most
    ``max_bits`` bits.  Texts without a word, and null texts, share the
    fingerprint zero, which links like any other.  Rows with equal ``doc_id``
    stay separate rows; a null ``doc_id`` never names a component unless it is
    the only one.  Other columns are ignored.
    """
    return grouped(docs, shingle, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate component: one whose ``doc_id`` names it.

    If several rows of a component have that id, one of them stays.  Equal ids
    on texts of different components are kept apart.  Rows without ``doc_id``
    can't be told apart and stay.
    """
    found = materialize(grouped(docs, shingle, max_bits).select("doc_id", "text_hash", "root", "component_id"), "groups")
    # An id alone settles nearly every row; only ids that repeat and name a component also need the text's hash.
    settled = materialize(found.where("doc_id is not null").groupBy(F.col("doc_id").alias("__id")).agg(
        F.count_if(F.col("doc_id") == F.col("component_id")).alias("named"), F.count("*").alias("rows")).where(
        "named = 0 or rows > 1").select("__id", (F.col("named") > 0).alias("repeats")), "settled")
    one = found.where("doc_id = component_id").join(
        settled.where("repeats"), F.col("doc_id") == F.col("__id"), "left_semi").groupBy(
        "root", F.col("doc_id").alias("__id")).agg(F.min("text_hash").alias("__text"))
    keyed = docs.withColumn("__id", F.col("doc_id").cast("long"))
    again = keyed.withColumn("__text", F.xxhash64("text")).join(
        materialize(one, "repeated"), ["__id", "__text"], "left_semi").dropDuplicates(["__id", "__text"])
    return keyed.join(settled.select("__id"), "__id", "left_anti").select(docs.columns).unionByName(again.select(docs.columns))
