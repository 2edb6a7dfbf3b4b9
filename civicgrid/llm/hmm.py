"""Language-model scores of documents by a hidden Markov model over words.

A hidden state emits a word in two steps: the kind of the word, which depends
on the state, and the word within its kind, which depends on counts over the
whole training text.  A word's kind is a hash of its ending, so unseen words
have one too.  Baum-Welch training sums its expected counts over all
partitions; scores come from the scaled forward recursion and are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from civicgrid.llm.chunks import CHUNK, by_hash, chunk_count, drawn, pack, part_count, unpack
from civicgrid.session import materialize

#: Kinds of words; the last one is that of the end of a document, written as an empty word.
KINDS, END = 1024, b""
STATES, SEGMENT = 8, 128
SCORES = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def words_of(text: str | None) -> list[bytes]:
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def kind_of(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word[-3:]) % (KINDS - 1) if word else KINDS - 1


@dataclass
class Chain:
    """``start[s]``, ``move[s, s']`` and ``emit[kind, s]`` of a hidden Markov model."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def drawn(cls, share: np.ndarray, seed: int = 3) -> Chain:
        draw = np.random.default_rng(seed)
        emit = share[:, None] * draw.uniform(0.2, 1.8, (KINDS, STATES))
        return cls(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.05 / STATES) + 0.95 * np.eye(STATES),
                   emit / emit.sum(0))

    @classmethod
    def fitted(cls, counts: np.ndarray) -> Chain:
        """From expected counts; every kind keeps a small probability in every state."""
        start, move, emit = np.split(counts, [STATES, STATES + STATES ** 2])
        start, move = start + 0.1, move.reshape(STATES, STATES) + 0.1
        emit = emit.reshape(KINDS, STATES)
        emit = emit + 0.5 * (emit.sum(1, keepdims=True) + 1) / (emit.sum() + KINDS)
        return cls(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))


def expected_counts(chain: Chain, sequences: list[np.ndarray]) -> np.ndarray:
    """One Baum-Welch expectation over sequences of kinds, read in segments of ``SEGMENT`` words."""
    parts = [s[i:i + SEGMENT] for s in sequences for i in range(0, len(s), SEGMENT)]
    total = np.zeros(STATES + STATES ** 2 + KINDS * STATES)
    start, move, emit = total[:STATES], total[STATES:STATES + STATES ** 2].reshape(STATES, STATES), \
        total[STATES + STATES ** 2:].reshape(KINDS, STATES)
    move_p, emit_p = chain.move.astype(np.float32), (chain.emit * KINDS).astype(np.float32)
    for at in range(0, len(parts), 4096):
        some = sorted(parts[at:at + 4096], key=len, reverse=True)
        sizes = np.fromiter(map(len, some), np.int64, len(some))
        codes = np.zeros((sizes[0], len(some)), np.uint16)
        for i, s in enumerate(some):
            codes[:len(s), i] = s
        active = [int((sizes > t).sum()) for t in range(sizes[0])]
        seen = [emit_p[codes[t, :n]] for t, n in enumerate(active)]
        ahead, scale = [], []
        for t, n in enumerate(active):
            a = seen[t] * (ahead[-1][:n] @ move_p if t else chain.start.astype(np.float32))
            scale.append(a.sum(1, keepdims=True))
            ahead.append(a / scale[-1])
        back = np.ones((active[-1], STATES), np.float32)
        for t in range(len(active) - 1, -1, -1):
            held = ahead[t] * back
            ahead[t], n = held, active[t]
            if t == 0:
                start += held.sum(0)
                break
            weighted = seen[t] * back / scale[t]
            previous = ahead[t - 1]
            move += (previous[:n].T @ weighted) * move_p
            back = np.ones((active[t - 1], STATES), np.float32)
            back[:n] = weighted @ move_p.T
        flat, held = np.concatenate([codes[t, :n] for t, n in enumerate(active)]), np.concatenate(ahead)
        for s in range(STATES):
            emit[:, s] += np.bincount(flat, held[:, s], KINDS)
    return total


def log_likelihoods(chain: Chain, sequences: list[np.ndarray]) -> np.ndarray:
    """Natural log-probability of each whole sequence of kinds."""
    order = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
    sizes = np.array([len(sequences[i]) for i in order])
    flat, firsts = np.concatenate([sequences[i] for i in order]), np.concatenate(([0], np.cumsum(sizes)[:-1]))
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
    total, state = np.zeros(len(order)), None
    for t, n in enumerate(active.tolist()):
        state = (chain.start if t == 0 else state[:n] @ chain.move) * chain.emit[flat[firsts[:n] + t]]
        scale = state.sum(1)
        state /= scale[:, None]
        total[:n] += np.log(scale)
    out = np.empty(len(order))
    out[order] = total
    return out


def kind_sequences(docs: DataFrame) -> DataFrame:
    """``(doc_id, kinds)``: the kind of each word of every document, as unsigned 16-bit integers."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[bytes, bytes] = {}
        for batch in batches:
            found = []
            for text in batch["text"]:
                words = words_of(text)
                for word in set(words).difference(known):
                    known[word] = kind_of(word).to_bytes(2, "little")
                found.append(b"".join(map(known.__getitem__, words)))
                if len(known) > 500_000:
                    known.clear()
            yield pd.DataFrame({"doc_id": batch["doc_id"], "kinds": found})
    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, kinds binary")


def train(sequences: DataFrame, sample: int = 6000, first_rounds: int = 15, rounds: int = 2) -> Chain:
    """Baum-Welch over all ``sequences``, begun from a chain fitted to ``sample`` segments drawn from them all."""
    size = 2 * SEGMENT
    segments = sequences.select("doc_id", "kinds", F.explode(F.sequence(
        F.lit(0), F.floor((F.octet_length("kinds") - 1) / size).cast("int"))).alias("at"))
    total = sequences.agg(F.sum(F.floor((F.octet_length("kinds") - 1) / size) + 1)).first()[0] or 0
    few = segments.where(drawn(sample, total, "doc_id", "at")).select("doc_id", "at", F.substring(
        "kinds", F.col("at") * size + 1, F.lit(size)).alias("kinds")).toPandas().sort_values(["doc_id", "at"])["kinds"]
    few = [np.frombuffer(k, "<u2") for k in few]
    share = np.bincount(np.concatenate(few) if few else [], minlength=KINDS) + 0.1
    chain = Chain.drawn(share / share.sum())
    for _ in range(first_rounds if few else 0):
        chain = Chain.fitted(expected_counts(chain, few))
    for _ in range(rounds):
        def run(batches: Iterator[pd.DataFrame], chain: Chain = chain) -> Iterator[pd.DataFrame]:
            total = sum(expected_counts(chain, [np.frombuffer(k, "<u2") for k in b["kinds"]]) for b in batches)
            if np.ndim(total):
                yield pd.DataFrame({"at": np.arange(len(total)), "n": total})
        counts = np.zeros(STATES + STATES ** 2 + KINDS * STATES)
        for row in sequences.select("kinds").mapInPandas(run, "at long, n double").groupBy("at").agg(F.sum("n")).collect():
            counts[row[0]] = row[1]
        chain = Chain.fitted(counts)
    return chain


def score(docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probabilities of every whole text, learnt from the rows for which ``learn`` holds.

    Words are lower-cased in A-Z, and each document ends with one end token.
    ``base_score`` is the add-one unigram model of the training text, ``score``
    the hidden Markov model; both give an unseen word the mass of one unseen
    word.  ``n_known`` counts tokens that occur in the training text, of
    ``train_tokens`` tokens.  A null text is empty.  Rows are scored one by
    one, whatever their ``doc_id``; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    chunks = chunk_count(docs)
    parts = part_count(chunks)
    chain = train(materialize(kind_sequences(docs.where("learn")), "kinds"))

    def owned(words: set[bytes]) -> dict[int, list[bytes]]:
        by_part: dict[int, list[bytes]] = {}
        for word in sorted(words):
            by_part.setdefault(xxhash.xxh3_64_intdigest(word) % parts, []).append(word)
        return by_part

    def ask(table: pa.Table) -> pa.Table:
        counts: Counter[bytes] = Counter()
        words: set[bytes] = set()
        for text, learnt in zip(table["text"].to_pylist(), table["learn"].to_pylist()):
            (counts if learnt else words).update(words_of(text))
        by_part = owned(words.union(counts))
        numbers = [np.fromiter((counts[w] for w in own), "<i8", len(own)) for own in by_part.values()]
        return pa.table({"part": pa.array(list(by_part), pa.int64()),
                         "asker": pa.array([table[CHUNK][0].as_py()] * len(by_part), pa.int64()),
                         "words": pa.array(map(pack, by_part.values()), pa.binary()),
                         "counts": pa.array([pack([n.tobytes()]) for n in numbers], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        total: Counter[bytes] = Counter()
        asked = [unpack(w) for w in table["words"].to_pylist()]
        for words, counts in zip(asked, table["counts"].to_pylist()):
            for word, n in zip(words, np.frombuffer(unpack(counts)[0], "<i8").tolist()):
                total[word] += n
        tokens, types = np.zeros(KINDS, np.int64), np.zeros(KINDS, np.int64)
        for word, n in total.items():
            if n:
                kind = kind_of(word)
                tokens[kind] += n
                types[kind] += 1
        replies = [pack([np.fromiter(map(total.__getitem__, w), "<i8", len(w)).tobytes()]) for w in asked]
        none = [None] * len(asked)
        return pa.table({"asker": pa.array([*table["asker"].to_pylist(), None], pa.int64()),
                         "part": pa.array([*table["part"].to_pylist(), None], pa.int64()),
                         "counts": pa.array([*replies, None], pa.binary()),
                         "tokens": pa.array([*none, tokens.tolist()], pa.list_(pa.int64())),
                         "types": pa.array([*none, types.tolist()], pa.list_(pa.int64()))})

    dealt = by_hash(docs, chunks)
    answers = materialize(dealt.groupBy(CHUNK).applyInArrow(ask, "part long, asker long, words binary, counts binary")
                          .groupBy("part").applyInArrow(
        answer, "asker long, part long, counts binary, tokens array<long>, types array<long>"), "counts")
    tokens, types = np.zeros(KINDS, np.int64), np.zeros(KINDS, np.int64)
    sums = answers.where("asker is null").select(F.posexplode(F.arrays_zip("tokens", "types"))).groupBy("pos").agg(
        F.sum("col.tokens"), F.sum("col.types"))
    for kind, n, v in sums.collect():
        tokens[kind], types[kind] = n, v
    all_tokens, base_room = int(tokens.sum()), np.log10(float(tokens.sum() + types.sum() + 1))
    kind_room = np.log10(tokens + types + 1.0)

    def finish(table: pa.Table, found: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.Table.from_pylist([], schema=empty)
        texts = [words_of(t) for t in table["text"].to_pylist()]
        by_part, index, counts, kinds = owned(set().union(*texts)), {}, [], []
        for part, reply in zip(found["part"].to_pylist(), found["counts"].to_pylist()):
            index.update(zip(by_part[part], range(len(index), len(index) + len(by_part[part]))))
            counts.append(np.frombuffer(unpack(reply)[0], "<i8"))
            kinds.append(np.fromiter(map(kind_of, by_part[part]), np.int64, len(by_part[part])))
        counts, kinds = np.concatenate(counts), np.concatenate(kinds)
        seen = np.log10(counts + 1.0)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        at = np.fromiter((index[w] for t in texts for w in t), np.int64, int(sizes.sum()))
        firsts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        base = np.add.reduceat(seen[at] - base_room, firsts)
        within = np.add.reduceat(seen[at] - kind_room[kinds[at]], firsts)
        hidden = log_likelihoods(chain, np.split(kinds[at], firsts[1:])) / np.log(10)
        return pa.table({"doc_id": table["doc_id"], "n_tokens": pa.array(sizes),
                         "n_known": pa.array(np.add.reduceat((counts[at] > 0).astype(np.int64), firsts)),
                         "train_tokens": pa.array([all_tokens] * len(texts), pa.int64()),
                         "base_score": pa.array(base), "score": pa.array(within + hidden)})

    empty = pa.schema([(n, pa.float64() if t == "double" else pa.int64())
                       for n, t in (c.split() for c in SCORES.split(", "))])
    return dealt.groupBy(CHUNK).cogroup(answers.where("asker is not null").groupBy("asker")).applyInArrow(
        finish, StructType.fromDDL(SCORES))
