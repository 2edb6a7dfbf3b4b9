"""BPE encoding with a segment tree over the ranks of adjacent pairs, and decoding.

The leaves of the tree are the ranks at which neighbouring symbols of a word
merge; each inner node holds the lowest rank below it, the leftmost one of
equals.  The root therefore names the next merge.  A merge changes three
leaves at most, each renewed on its way to the root, so a run of n characters
without white space takes n log n steps however long it is.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType
from tokenizers import Tokenizer

from civicgrid.llm.chunks import extended
from civicgrid.llm.workers import Memo, held

#: A leaf without a merge; positions take the lower bits of the others.
NONE, PLACE = 1 << 62, 40
_BEYOND_LATIN = re.compile("[^\x00-\u024f]").search


def merge(symbols: list[int], ranks: dict[tuple[int, int], int], made: list[int]) -> list[int]:
    """The ids left of ``symbols`` when no adjacent pair merges any more.

    ``ranks`` has the rank of each pair that merges, shifted by ``PLACE`` bits,
    and ``made`` the id that the merge of each rank gives.
    """
    count = len(symbols)
    if count < 2:
        return symbols
    size = 1 << (count - 2).bit_length()
    rank_of = ranks.get
    level = [rank_of(pair, NONE) | i for i, pair in enumerate(zip(symbols, symbols[1:]))] + [NONE] * (size + 1 - count)
    levels = [level]
    while len(level) > 1:
        level = list(map(min, level[::2], level[1::2]))
        levels.append(level)
    tree = [NONE, *chain.from_iterable(reversed(levels))]
    after, before = list(range(1, count + 1)), list(range(-1, count - 1))
    while (first := tree[1]) < NONE:
        i = first & (1 << PLACE) - 1
        gone = after[i]
        symbols[i], symbols[gone] = merged, _ = made[first >> PLACE], -1
        after[i] = follower = after[gone]
        if follower < count:
            before[follower] = i
            changed = [(gone, NONE), (i, rank_of((merged, symbols[follower]), NONE) | i)]
        else:
            changed = [(i, NONE)]
        leader = before[i]
        if leader >= 0:
            changed.append((leader, rank_of((symbols[leader], merged), NONE) | leader))
        for leaf, value in changed:
            leaf += size
            if tree[leaf] >= NONE <= value:
                continue
            tree[leaf] = value
            while leaf > 1:
                beside = tree[leaf ^ 1]
                leaf >>= 1
                if beside < value:
                    value = beside
                if tree[leaf] == value:
                    break
                tree[leaf] = value
    return [s for s in symbols if s >= 0]


class Codec:
    """Encoder and decoder of one tokenizer file whose splitter keeps the matches of a pattern, byte by byte.

    Each distinct match is merged once and remembered, in bounded memory.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        split, byte_level = parts["pre_tokenizer"]["pretokenizers"]
        if not (split["invert"] and split["behavior"] == "Removed" and byte_level["type"] == "ByteLevel"):
            raise ValueError(f"{path} splits texts in a way that is not supported")
        self.matches = regex.compile(split["pattern"]["Regex"]).findall
        self.normalizer = Tokenizer.from_file(path).normalizer
        steps = parts["normalizer"]["normalizers"]
        self.lowers = [s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"] and steps[1]["pattern"] == {"Regex": r"\s+"}
        vocabulary, end = parts["model"]["vocab"], parts["model"]["end_of_word_suffix"]
        # Printable bytes stand for themselves, the others for the letters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = [chr(b) if b in printable else chr(256 + b - sum(p < b for p in printable)) for b in range(256)]
        self.inner, self.last = [vocabulary[c] for c in letters], [vocabulary[c + end] for c in letters]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in parts["model"]["merges"]]
        self.ranks = {(vocabulary[a], vocabulary[b]): rank << PLACE for rank, (a, b) in enumerate(pairs)}
        self.made = [vocabulary[a + b] for a, b in pairs]
        self.added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.added)) + ")").split if self.added else lambda text: [text]
        self.names = {i: token for token, i in (vocabulary | self.added).items()}
        self.known = Memo(self._part, limit=256 << 20)

    def _part(self, part: str) -> bytes:
        *first, last = part.encode()
        return array("I", merge([*map(self.inner.__getitem__, first), self.last[last]], self.ranks, self.made)).tobytes()

    def normalize(self, text: str) -> str:
        """The text as the file's normaliser leaves it, but for white space, which no match holds.

        Up to U+024F there is nothing to compose, and letters have their lower case wherever they stand.
        """
        return text.lower() if self.lowers and not _BEYOND_LATIN(text) else self.normalizer.normalize_str(text)

    def encode(self, text: str | None) -> bytes:
        return b"".join(
            self.added[piece].to_bytes(4, "little") if piece in self.added else
            b"".join(map(self.known.__getitem__, self.matches(self.normalize(piece)))) for piece in self.cut(text or "") if piece)

    def decode(self, ids: bytes | None) -> str:
        return " ".join(map(self.names.__getitem__, array("I", ids or b"")))


def codec(path: str) -> Codec:
    return held(("codec", path), lambda: Codec(path))


def _with_column(docs: DataFrame, source: str, name: str, kind, method: str, path: str) -> DataFrame:
    docs = docs.drop(name)

    def run(batches):
        convert = getattr(codec(path), method)
        for batch in batches:
            values = map(convert, batch.column(batch.schema.get_field_index(source)).to_pylist())
            out = pa.array(values, pa.binary() if isinstance(kind, BinaryType) else pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, out], names=[*batch.schema.names, name])
    return docs.mapInArrow(run, extended(docs, **{name: kind}))


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with ``ids``: the token ids of ``text`` as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a tokenizer file that every executor can
    open.  Its special tokens count as such where a text spells them out; none
    are added.  A null or empty text has no ids.  An ``ids`` column in ``docs``
    is replaced; all other columns and rows stay, repeated ones too.
    """
    return _with_column(docs, "text", "ids", BinaryType(), "encode", tokenizer)


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with ``decoded``: the tokens of ``ids``, joined by blanks (null: the empty text)."""
    return _with_column(encoded, "ids", "decoded", StringType(), "decode", tokenizer)


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Number of tokens of each document, and digests of its ids and of the text decoded from them.

    Both directions run in one pass, so neither ids nor decoded texts leave the worker.
    """
    schema = StructType([docs.schema["doc_id"], StructField("n_tokens", LongType()),
                         StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())])

    def run(batches):
        both = codec(tokenizer)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = both.encode(text.as_py())
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                             hashlib.sha256(both.decode(ids).encode()).hexdigest()))
            counts, *digests = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), *(pa.array(d, pa.string()) for d in digests)], names=schema.names)
    return docs.select("doc_id", "text").mapInArrow(run, schema)
