"""Removal of passages that an earlier document already holds.

Every window of ``width`` consecutive words gets a Rabin-Karp hash: the words'
64-bit hashes are the digits of a polynomial modulo 2**64.  Spark brings equal
hashes together and finds those that an earlier document holds; the windows
concerned merge into maximal intervals of words, which are cut out.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType

from civicgrid.llm.chunks import CHUNK, chunk_count, deal, extended, load, part_count
from civicgrid.llm.workers import release

BASE = np.uint64(0x9E3779B97F4A7C15)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def window_hashes(texts: list[str | None], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all windows, the document of each, and the number of words of each document."""
    digest = xxhash.xxh3_64_intdigest
    digits = [np.fromiter(map(digest, (t or "").encode("utf-8", "surrogatepass").split()), np.uint64) for t in texts]
    sizes = np.fromiter(map(len, digits), np.int64, len(digits))
    flat = np.concatenate(digits) if digits else np.zeros(0, np.uint64)
    del digits
    owner = np.repeat(np.arange(len(texts)), sizes)
    if len(flat) < width:
        return flat[:0], owner[:0], sizes
    last = len(flat) - width + 1
    hashes = np.zeros(last, np.uint64)
    for j in range(width):
        hashes = hashes * BASE + flat[j:j + last]
    inside = owner[:last] == owner[width - 1:]
    return hashes[inside], owner[:last][inside], sizes


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Parts follow the order of the hashes."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _planes(hashes: np.ndarray) -> bytes:
    """Sorted hashes, most significant bytes together, which compresses what neighbours share."""
    return hashes.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _hashes(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(">u8").ravel().astype(np.uint64)


def _cut(text: str, removed: np.ndarray) -> str:
    """``text`` without the words marked; white space before a removed interval stays."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], removed.view(np.int8), [0]))))
    starts = [m.start() for m in WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for first, after in zip(edges[::2].tolist(), edges[1::2].tolist()):
        kept.append(text[at:starts[first]])
        at = starts[after]
    return "".join(kept) + text[at:]


def lowest_ids(docs: DataFrame, chunks: int) -> np.ndarray:
    """The lowest ``doc_id`` of each chunk of neighbouring ids, for chunks that hold about equal loads.

    Spark samples the ids to cut them into ranges, each as often as its
    document's load exceeds the mean, so gaps, clusters and long texts don't
    matter.  The result has eight bytes for each chunk, not for each document.
    """
    ids = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), load().alias("load"))
    mean = ids.agg(F.avg("load")).first()[0] or 1.0
    spread = ids.select("id", F.explode(F.sequence(F.lit(0), F.floor(F.col("load") / mean).cast("int"))))
    lows = spread.repartitionByRange(chunks, "id").groupBy(F.spark_partition_id()).agg(F.min("id").alias("low"))
    return np.sort(np.array([row["low"] for row in lows.collect()], np.int64))


def place_by_id(docs: DataFrame, chunks: int) -> Column:
    """A chunk number that never falls as ``doc_id`` rises; rows without id get negative ones by their text."""
    lows = lowest_ids(docs, chunks)

    @F.pandas_udf("long")
    def place(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(lows, ids.to_numpy(), "right"))
    return F.when(F.col("doc_id").isNull(), -1 - F.pmod(F.xxhash64("text"), F.lit(chunks))).otherwise(
        place(F.coalesce(F.col("doc_id").cast("long"), F.lit(0).cast("long"))))


def remove_repeats(docs: DataFrame, width: int = 13) -> DataFrame:
    """``docs`` without the words that an earlier document's passages cover.

    A word goes if it lies in a window of ``width`` consecutive words of its
    document that also starts in a document with a smaller ``doc_id``; windows
    are judged on the texts as given.  All columns stay, ``text`` holds what is
    left, and ``n_words`` and ``n_removed`` (long) are added or replaced.  A
    null text stays null with zero words.  Rows without ``doc_id`` come neither
    before nor after any other and stay whole.  Rows with equal ``doc_id``
    don't shorten each other.  Two different windows are taken for equal if
    their 64-bit hashes collide.
    """
    docs = docs.drop("n_words", "n_removed")
    chunks = chunk_count(docs)
    parts = part_count(chunks)
    # Chunks follow the order of the ids, so "an earlier chunk" means "a smaller id".
    dealt = deal(docs, place_by_id(docs, chunks), chunks)

    def ask(table: pa.Table) -> pa.Table:
        release()
        chunk = table[CHUNK][0].as_py()
        hashes = np.unique(window_hashes(table["text"].to_pylist() if chunk >= 0 else [], width)[0])
        places, starts = np.unique(part_of(hashes, parts), return_index=True)
        ends = [*starts[1:].tolist(), len(hashes)]
        rows = [_planes(hashes[i:j]) for i, j in zip(starts.tolist(), ends)]
        return pa.table({"part": pa.array(places, pa.int64()), "asker": pa.array([chunk] * len(rows), pa.int64()),
                         "hashes": pa.array(rows, pa.binary())})

    def find(table: pa.Table) -> pa.Table:
        table = table.sort_by("asker")
        lists = [_hashes(x) for x in table["hashes"].to_pylist()]
        every = np.concatenate(lists)
        order = np.argsort(every, kind="stable")
        later = np.zeros(len(every), bool)
        later[order[1:]] = every[order[1:]] == every[order[:-1]]
        marks = np.split(later, np.cumsum([len(x) for x in lists])[:-1])
        return pa.table({"asker": table["asker"], "part": table["part"],
                         "seen": pa.array([np.packbits(m).tobytes() if m.any() else None for m in marks], pa.binary())}
                        ).filter(pa.array([bool(m.any()) for m in marks]))

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        texts = table["text"].to_pylist()
        if not texts or table[CHUNK][0].as_py() < 0:
            ids = np.zeros(len(texts), np.int64)
        else:
            ids = table["doc_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        ranked = [texts[i] for i in order]
        hashes, owner, sizes = window_hashes(ranked, width)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        seen = np.zeros(len(distinct), bool)
        place = part_of(distinct, parts)
        for part, bits in zip(found["part"].to_pylist(), found["seen"].to_pylist()):
            i, j = np.searchsorted(place, [part, part + 1])
            seen[i:j] = np.unpackbits(np.frombuffer(bits, np.uint8), count=j - i).astype(bool)
        ranked_ids = ids[order]
        repeated = seen[which] | (ranked_ids[owner[first[which]]] < ranked_ids[owner])
        starts = np.concatenate(([0], np.cumsum(sizes)))
        offset = np.arange(len(hashes)) - np.searchsorted(owner, owner)
        at = (starts[owner] + offset)[repeated]
        cover = np.zeros(starts[-1] + 1, np.int64)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + width, -1)
        removed = np.cumsum(cover[:-1]) > 0
        gone = np.zeros(len(texts), np.int64)
        for i, row in enumerate(order.tolist()):
            mine = removed[starts[i]:starts[i + 1]]
            gone[row] = mine.sum()
            if gone[row]:
                texts[row] = _cut(texts[row], mine)
        words = np.zeros(len(texts), np.int64)
        words[order] = sizes
        at_text = table.schema.get_field_index("text")
        out = table.set_column(at_text, "text", pa.array(texts, table.schema.field("text").type)).drop_columns([CHUNK])
        return out.append_column("n_words", pa.array(words)).append_column("n_removed", pa.array(gone))

    asked = dealt.groupBy(CHUNK).applyInArrow(ask, "part long, asker long, hashes binary")
    found = asked.groupBy("part").applyInArrow(find, "asker long, part long, seen binary")
    return dealt.groupBy(CHUNK).cogroup(found.groupBy("asker")).applyInArrow(
        cut, extended(docs, n_words=LongType(), n_removed=LongType()))
