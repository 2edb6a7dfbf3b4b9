"""Packing of tokenised documents into training sequences of one length.

Each partition keeps a fixed number of open windows.  A document's full
sequences leave at once; its rest goes into the open window it fits best.  If
it fits none, the fullest window is topped up with the start of the rest and
leaves.  When a partition ends, its open windows are merged into full ones, and
what is left over, less than one sequence, is merged across partitions in the
same way until a single window remains.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from civicgrid.llm.workers import held
from civicgrid.session import materialize

PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long, full boolean"
#: Words whose ids a worker remembers, about 80 MB, and leftovers merged by one task.
REMEMBERED, MERGED = 500_000, 256
#: Partitions and sequences that one level of merging can number.
PARTITION_BITS, SEQUENCE_BITS = 24, 32


class WordIds:
    """Token ids of texts by a tokenizer that lower-cases and drops white space.

    No token reaches across white space, so each distinct word is encoded once
    and remembered.  Words of Latin letters, digits and signs go straight to
    the tokenizer's BPE model; all others take its whole course.
    """

    plain = regex.compile("[!-~¡-ɏ]+")
    split = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self.letters = {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}
        self.known: dict[str, bytes] = {}

    def _encode(self, word: str) -> bytes:
        if self.plain.fullmatch(word) and "<|" not in word:
            ids = [t.id for part in self.split.findall(word.lower())
                   for t in self.model.tokenize(part.encode().decode("latin-1").translate(self.letters))]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        words = text.replace("\n", " ").split(" ")
        for word in set(words).difference(known):
            known[word] = self._encode(word)
        return b"".join(map(known.__getitem__, words))


def word_ids(path: str) -> WordIds:
    return held(("word ids", path), lambda: WordIds(path))


class Packer:
    """The open windows of one partition; pieces are ``(doc_id, start, ids, doc_tokens)``."""

    def __init__(self, size: int, windows: int, first_id: int):
        self.size, self.windows, self.next_id = size, windows, first_id
        self.open: list[tuple[int, list]] = []
        self.rows: list[tuple] = []

    def emit(self, pieces: list[tuple], full: bool = True) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, ids, total, self.next_id, offset, full))
            offset += len(ids) // 4
        self.next_id += 1

    def add(self, doc_id, start: int, ids: bytes, total: int) -> None:
        whole = len(ids) // 4 // self.size * self.size
        for at in range(0, whole, self.size):
            self.emit([(doc_id, start + at, ids[4 * at:4 * (at + self.size)], total)])
        start, ids = start + whole, ids[4 * whole:]
        while ids:
            n = len(ids) // 4
            fitting = [i for i, (used, _) in enumerate(self.open) if used + n <= self.size]
            if fitting:
                used, pieces = self.open.pop(max(fitting, key=lambda i: self.open[i][0]))
            elif len(self.open) < self.windows:
                used, pieces = 0, []
            else:
                used, pieces = self.open.pop(max(range(len(self.open)), key=lambda i: self.open[i][0]))
            n = min(n, self.size - used)
            pieces.append((doc_id, start, ids[:4 * n], total))
            start, ids = start + n, ids[4 * n:]
            if used + n == self.size:
                self.emit(pieces)
            else:
                self.open.append((used + n, pieces))

    def close(self) -> None:
        """Merge the open windows; at most one partly filled window remains, marked as not full."""
        left = [piece for _, pieces in sorted(self.open, key=lambda w: -w[0]) for piece in pieces]
        self.open, pieces, used = [], [], 0
        for doc_id, start, ids, total in left:
            while ids:
                n = min(len(ids) // 4, self.size - used)
                pieces.append((doc_id, start, ids[:4 * n], total))
                start, ids, used = start + n, ids[4 * n:], used + n
                if used == self.size:
                    self.emit(pieces)
                    pieces, used = [], 0
        if pieces:
            self.emit(pieces, full=False)

    def take(self) -> pd.DataFrame:
        rows, self.rows = self.rows, []
        columns = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset", "full"]
        out = pd.DataFrame(rows, columns=columns)
        return out.astype({"doc_id": "Int64"})


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1, size: int = 2048, windows: int = 64) -> DataFrame:
    """Pieces of tokenised documents, placed in sequences of at most ``size`` tokens.

    ``tokenizer`` is the path of a tokenizer file that every executor can open.
    A document's ids are those of its text and then ``end_id``; a null text
    counts as empty.  Each piece has ``doc_id``, ``start`` (ids of the document
    before it), ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  All sequences are full but
    the last.  Rows are packed one by one, whatever their ``doc_id``.
    """
    def first_id(level: int) -> int:
        return (level << PARTITION_BITS | TaskContext.get().partitionId()) << SEQUENCE_BITS

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of, packer = word_ids(tokenizer), Packer(size, windows, first_id(0))
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = ids_of(text) + end
                packer.add(None if pd.isna(doc_id) else int(doc_id), 0, ids, len(ids) // 4)
            yield packer.take()
        packer.close()
        yield packer.take()

    def merge(level: int):
        def run_merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            packer = Packer(size, windows, first_id(level))
            for batch in batches:
                for doc_id, start, ids, total in zip(batch["doc_id"], batch["start"], batch["ids"], batch["doc_tokens"]):
                    packer.add(None if pd.isna(doc_id) else int(doc_id), start, ids, total)
                yield packer.take()
            packer.close()
            yield packer.take()
        return run_merge

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    packed = materialize(texts.mapInPandas(run, PIECES), "packed")
    done, left, level = packed.where("full"), packed.where("not full"), 1
    tasks = left.select("sequence_id").distinct().count()
    while tasks > 1:
        tasks = -(-tasks // MERGED)
        order = left.repartition(tasks, "sequence_id").sortWithinPartitions("sequence_id", "offset")
        merged = materialize(order.mapInPandas(merge(level), PIECES), "merged")
        done, left, level = done.unionByName(merged.where("full")), merged.where("not full"), level + 1
    return done.unionByName(left).drop("full")


def piece_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The pieces of packed documents with a checksum in place of their ids."""
    return pack(docs, tokenizer).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
