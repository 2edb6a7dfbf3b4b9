"""Byte-level BPE encoding and decoding of a corpus, each distinct word encoded once.

A text is cut before every single space that stands between two words, where
no match of the split pattern can reach across.  Each chunk of documents sends
its distinct pieces to the part of the corpus-wide vocabulary that owns them;
there every piece is encoded once, and its ids go back to all chunks that
asked.  Documents are then reassembled piece by piece, in order.  Decoding
looks up each id in the table of token bytes, which the rank file bounds.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
import zstandard
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from civicgrid.llm.chunks import CHUNK, by_hash, chunk_count, extended, pack, part_count, unpack

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_DOUBLE = re.compile(r" \s|\s ")
_BETWEEN = re.compile(r"(?<=\S)(?= \S)")


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def encoder(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


@lru_cache(maxsize=2)
def token_bytes(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(path).items()}


def pieces(text: str) -> list[str]:
    """``text`` in pieces that can be encoded on their own; joined they are the text."""
    if _DOUBLE.search(text):
        return _BETWEEN.split(text)
    first, *rest = text.split(" ")
    found = [first, *[" " + x for x in rest]]
    return found if first else found[1:]


def encode(docs: DataFrame, ranks: str) -> DataFrame:
    """``docs`` with ``ids``: the token ids of ``text`` as little-endian unsigned 32-bit integers.

    ``ranks`` is the path of a rank file that every executor can open.  No
    special tokens are recognised or added.  A null or empty text has no ids.
    ``text`` is dropped and an ``ids`` column in ``docs`` is replaced; all
    other columns stay.
    """
    docs = docs.drop("ids")
    chunks = chunk_count(docs)
    parts = part_count(chunks)
    packed = StructType([StructField("text", BinaryType()) if f.name == "text" else f for f in docs.schema.fields])

    def squeeze(batches):
        press = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [press.compress((t or "").encode("utf-8", "surrogatepass")) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, "text", pa.array(texts, pa.binary()))

    def split(table: pa.Table) -> list[list[str]]:
        press = zstandard.ZstdDecompressor()
        return [pieces(press.decompress(t).decode("utf-8", "surrogatepass")) for t in table["text"].to_pylist()]

    def distinct(docs_pieces: list[list[str]]) -> dict[int, list[bytes]]:
        """The distinct pieces by the part that owns them, each list in a fixed order."""
        owned: dict[int, list[bytes]] = {}
        for piece in sorted(set().union(*docs_pieces)):
            raw = piece.encode("utf-8", "surrogatepass")
            owned.setdefault(xxhash.xxh3_64_intdigest(raw) % parts, []).append(raw)
        return owned

    def ask(table: pa.Table) -> pa.Table:
        owned = distinct(split(table))
        return pa.table({"part": pa.array(list(owned), pa.int64()),
                         "asker": pa.array([table[CHUNK][0].as_py()] * len(owned), pa.int64()),
                         "pieces": pa.array(map(pack, owned.values()), pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        encoded: dict[bytes, bytes] = {}
        run, replies = encoder(ranks).encode_ordinary, []
        for asked in table["pieces"].to_pylist():
            asked = unpack(asked)
            for piece in asked:
                if piece not in encoded:
                    encoded[piece] = np.array(run(piece.decode("utf-8", "surrogatepass")), "<u4").tobytes()
            replies.append(pack([encoded[piece] for piece in asked]))
        return pa.table({"asker": table["asker"], "part": table["part"], "ids": pa.array(replies, pa.binary())})

    def assemble(table: pa.Table, found: pa.Table) -> pa.Table:
        texts = split(table)
        owned, known = distinct(texts), {}
        for part, reply in zip(found["part"].to_pylist(), found["ids"].to_pylist()):
            known.update(zip((p.decode("utf-8", "surrogatepass") for p in owned[part]), unpack(reply)))
        ids = [b"".join(map(known.__getitem__, t)) for t in texts]
        return table.drop_columns([CHUNK, "text"]).append_column("ids", pa.array(ids, pa.binary()))

    dealt = by_hash(docs.mapInArrow(squeeze, packed), chunks)
    asked = dealt.groupBy(CHUNK).applyInArrow(ask, "part long, asker long, pieces binary")
    replies = asked.groupBy("part").applyInArrow(answer, "asker long, part long, ids binary")
    return dealt.groupBy(CHUNK).cogroup(replies.groupBy("asker")).applyInArrow(
        assemble, extended(docs, "text", ids=BinaryType()))


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that ``ids`` stand for (null: none)."""
    encoded = encoded.drop("decoded")

    def run(batches):
        table = token_bytes(ranks)
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index("ids")).to_pylist()
            raw = [b"".join(map(table.__getitem__, np.frombuffer(i or b"", "<u4").tolist())) for i in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(raw, pa.binary())],
                                             names=[*batch.schema.names, "decoded"])
    return encoded.mapInArrow(run, extended(encoded, decoded=BinaryType()))


def round_trip(docs: DataFrame, ranks: str) -> DataFrame:
    """Length and digests of each document's ids, and the digest of the text decoded from them."""
    decoded = decode(encode(docs.select("doc_id", "text"), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
