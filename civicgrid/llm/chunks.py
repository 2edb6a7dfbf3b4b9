"""Documents dealt into chunks, and tables of byte strings that chunks send to each other.

Several operators must look up every word or window of a document in a table
built from the whole corpus.  Sending each occurrence to that table would
shuffle more than the corpus itself.  Documents are therefore dealt into
chunks of bounded size, each chunk asks once for each distinct
string it holds, and the answers return to the chunk.  The documents
themselves are shuffled once: Spark reuses that exchange for the asking and
the answering step.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DataType, StructField, StructType

#: Name of the chunk column while documents are dealt out.
CHUNK = "__chunk"
#: Bytes of text in a chunk, and what a row counts besides its text.
SIZE, ROW = 6 << 20, 500


def extended(docs: DataFrame, without: str | None = None, **added: DataType) -> StructType:
    """The schema of ``docs`` without one column and with ``added`` ones."""
    return StructType([f for f in docs.schema.fields if f.name != without] + [StructField(n, t) for n, t in added.items()])


def load() -> Column:
    """What a document counts towards its chunk; a text longer than a chunk has one to itself."""
    return F.coalesce(F.octet_length("text"), F.lit(0)) + ROW


def chunk_count(docs: DataFrame, size: int = SIZE) -> int:
    return max(1, ceil((docs.agg(F.sum(load())).first()[0] or 0) / size))


def by_hash(docs: DataFrame, chunks: int) -> DataFrame:
    """``docs`` dealt into ``chunks`` by a hash of id and text, so that rows without id spread too."""
    return deal(docs, F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)), chunks)


def deal(docs: DataFrame, chunk: Column, chunks: int) -> DataFrame:
    return docs.withColumn(CHUNK, chunk).repartition(chunks, CHUNK)


def part_count(chunks: int) -> int:
    """Parts of the corpus-wide table; each gets as much as about four chunks ask for."""
    return max(1, ceil(chunks / 4))


def drawn(rows: int, total: int, *key: str) -> Column:
    """Holds for about ``rows`` of ``total`` rows, chosen by a hash of ``key``.

    A filter keeps the rest on the executors; a sorted limit would send so many rows from every partition.
    """
    return F.pmod(F.xxhash64(*key), F.lit(1 << 40)) <= F.lit(int((1 << 40) * min(1.0, rows / max(total, 1))))


def pack(strings: list[bytes]) -> bytes:
    """Byte strings as one compressed value."""
    lengths = np.fromiter(map(len, strings), "<u4", len(strings)).view(np.uint8).reshape(-1, 4)
    head = len(strings).to_bytes(4, "little") + lengths.T.tobytes()
    return zstandard.ZstdCompressor(level=1).compress(head + b"".join(strings))


def unpack(packed: bytes) -> list[bytes]:
    raw = zstandard.ZstdDecompressor().decompress(packed)
    n = int.from_bytes(raw[:4], "little")
    lengths = np.ascontiguousarray(np.frombuffer(raw, np.uint8, 4 * n, 4).reshape(4, n).T).view("<u4").ravel()
    ends = np.cumsum(lengths, dtype=np.int64) + 4 + 4 * n
    return [raw[i:j] for i, j in zip((ends - lengths).tolist(), ends.tolist())]
