"""Language identification by a bidirectional recurrent network over bytes.

A gated recurrent unit reads each word's bytes forwards, another backwards,
and every position is labelled with a probability for each language.  The
probabilities of all positions of a document are averaged.  Both units start
afresh at white space, so a word is labelled the same wherever it stands and a
worker computes it once.  Training is plain backpropagation through time.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from civicgrid.llm.workers import held

#: Longest run of bytes read at once; longer words are read in pieces.
SPAN = 48
#: Words a worker remembers: 48 MB at about 240 bytes for each.
REMEMBERED = 200_000
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")


def spans(text: str) -> list[bytes]:
    """The words of ``text`` as the network reads them."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if max(map(len, words), default=0) <= SPAN:
        return words
    return [w[i:i + SPAN] for w in words for i in range(0, len(w), SPAN)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class ByteNetwork:
    """The network, its training and its labels; ``languages`` names the outputs in order."""

    def __init__(self, languages: list[str], hidden: int = 16, width: int = 12, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        self.p = {"embed": draw.normal(0, 0.5, (256, width)), "out": draw.normal(0, 0.2, (2 * hidden, len(languages))),
                  "out_b": np.zeros(len(languages))}
        for way in "fb":
            self.p |= {f"{way}_in": draw.normal(0, width ** -0.5, (width, 3 * hidden)),
                       f"{way}_h": draw.normal(0, hidden ** -0.5, (hidden, 3 * hidden)), f"{way}_b": np.zeros(3 * hidden)}
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _run(self, way: str, codes: np.ndarray, steps: list | None = None) -> np.ndarray:
        """Hidden states ``[position, word, unit]`` of one direction; ``steps`` gathers what training needs."""
        n, h = self.hidden, np.zeros((len(codes), self.hidden), np.float32)
        table = self.p["embed"] @ self.p[f"{way}_in"] + self.p[f"{way}_b"]
        states = np.empty((codes.shape[1], len(codes), n), np.float32)
        order = range(codes.shape[1]) if way == "f" else range(codes.shape[1] - 1, -1, -1)
        for t in order:
            x, u = table[codes[:, t]], h @ self.p[f"{way}_h"]
            gates = _sigmoid(x[:, :2 * n] + u[:, :2 * n])
            keep, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(x[:, 2 * n:] + reset * u[:, 2 * n:])
            if steps is not None:
                steps.append((t, h, keep, reset, new, u[:, 2 * n:]))
            h = new + keep * (h - new)
            states[t] = h
        return states

    def label(self, codes: np.ndarray) -> np.ndarray:
        """Probabilities ``[position, word, language]`` of words of one length, given as byte codes."""
        return self._softmax(np.concatenate((self._run("f", codes), self._run("b", codes)), axis=2))

    def _softmax(self, states: np.ndarray) -> np.ndarray:
        scores = states @ self.p["out"] + self.p["out_b"]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True)

    def gradients(self, codes: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy of all positions, by backpropagation through time."""
        n, steps = self.hidden, {"f": [], "b": []}
        states = np.concatenate([self._run(way, codes, steps[way]) for way in "fb"], axis=2)
        error = self._softmax(states)
        error[:, np.arange(len(codes)), target] -= 1
        error /= codes.size
        g = {"out": np.tensordot(states, error, ((0, 1), (0, 1))), "out_b": error.sum((0, 1)),
             "embed": np.zeros_like(self.p["embed"])}
        back = error @ self.p["out"].T
        for way, part in (("f", back[..., :n]), ("b", back[..., n:])):
            recurrent, carried = self.p[f"{way}_h"], np.zeros((len(codes), n), np.float32)
            g |= {f"{way}_h": np.zeros_like(recurrent), f"{way}_in": 0, f"{way}_b": 0}
            for t, h, keep, reset, new, u in reversed(steps[way]):
                d = part[t] + carried
                d_new = d * (1 - keep) * (1 - new * new)
                d_keep = d * (h - new) * keep * (1 - keep)
                d_reset = d_new * u * reset * (1 - reset)
                d_x = np.concatenate((d_keep, d_reset, d_new), axis=1)
                d_u = np.concatenate((d_keep, d_reset, d_new * reset), axis=1)
                g[f"{way}_h"] += h.T @ d_u
                read = self.p["embed"][codes[:, t]]
                g[f"{way}_in"] = g[f"{way}_in"] + read.T @ d_x
                g[f"{way}_b"] = g[f"{way}_b"] + d_x.sum(0)
                np.add.at(g["embed"], codes[:, t], d_x @ self.p[f"{way}_in"].T)
                carried = d * keep + d_u @ recurrent.T
        return g

    def train(self, words: list[bytes], target: np.ndarray, epochs: int = 5, batch: int = 512, rate: float = 0.01) -> None:
        """Adam over batches of words of equal length."""
        draw, sizes = np.random.default_rng(1), np.fromiter(map(len, words), np.int64, len(words))
        groups = [(g, np.frombuffer(b"".join(words[i] for i in g), np.uint8).reshape(len(g), -1))
                  for g in (np.flatnonzero(sizes == n) for n in np.unique(sizes))]
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square, step = {k: np.zeros_like(v) for k, v in self.p.items()}, 0
        for epoch in range(epochs):
            batches = [(i, part) for i, (g, _) in enumerate(groups)
                       for part in np.array_split(draw.permutation(len(g)), -(-len(g) // batch))]
            for k in draw.permutation(len(batches)).tolist():
                group, part = batches[k]
                found = self.gradients(groups[group][1][part], target[groups[group][0][part]])
                step += 1
                pace = rate * (1 - epoch / epochs) * min(1, len(part) / batch * 2)
                for name, slope in found.items():
                    mean[name] = 0.9 * mean[name] + 0.1 * slope
                    square[name] = 0.99 * square[name] + 0.01 * slope * slope
                    self.p[name] -= (pace * (mean[name] / (1 - 0.9 ** step)) / (
                        np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)


class Labeller:
    """Pooled probabilities of documents; those of each distinct word are remembered."""

    def __init__(self, network: ByteNetwork):
        self.network = network
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.sums = np.zeros((REMEMBERED // 4, len(self.network.languages) + 1), np.float32)

    def learn(self, words: set[bytes]) -> None:
        by_size: dict[int, list[bytes]] = {}
        for word in words:
            by_size.setdefault(len(word), []).append(word)
        for size, group in by_size.items():
            for at in range(0, len(group), 8192):
                part = group[at:at + 8192]
                first = len(self.known)
                while first + len(part) > len(self.sums):
                    self.sums = np.concatenate((self.sums, np.zeros_like(self.sums)))
                codes = np.frombuffer(b"".join(part), np.uint8).reshape(len(part), size)
                self.sums[first:first + len(part), :-1] = self.network.label(codes).sum(0)
                self.sums[first:first + len(part), -1] = size
                self.known.update(zip(part, range(first, first + len(part))))

    def __call__(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        names, scores = [], []
        for at in range(0, len(texts), 512):
            part = [spans(t) if t and _LETTER.search(t) else [] for t in texts[at:at + 512]]
            if len(self.known) > REMEMBERED:
                self.forget()
            self.learn(set().union(*part).difference(self.known))
            for words in part:
                if not words:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                found = self.sums[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))].sum(0, dtype=np.float64)
                best = int(found[:-1].argmax())
                names.append(self.network.languages[best])
                scores.append(float(min(1.0, found[best] / found[-1])))
        return names, scores


def _labeller(model: bytes) -> Labeller:
    return held(("labeller", model), lambda: Labeller(pickle.loads(model)))


def training_words(labelled: DataFrame, docs_per_language: int = 600, words_per_doc: int = 40) -> DataFrame:
    """``(lang, word)``: words drawn from whole texts of about ``docs_per_language`` documents a language.

    Both bounds keep the sample at one size however many rows there are; rows
    are chosen by a hash of their id.
    """
    # One number for each language, which the network has an output for anyway; no text is shuffled.
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return labelled.select("lang", F.lit(None).cast("binary").alias("word")).where("false")
    rows = F.element_at(F.create_map([F.lit(x) for pair in counts.items() for x in pair]), F.col("lang"))
    share = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30)) / (1 << 30)
    chosen = labelled.where(share < docs_per_language / rows).select("lang", "text")

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(lang, w) for lang, text in zip(batch["lang"], batch["text"]) if _LETTER.search(text)
                    for w in _spread(spans(text), words_per_doc)]
            yield pd.DataFrame(rows, columns=["lang", "word"])
    return chosen.mapInPandas(draw, "lang string, word binary")


def _spread(words: list[bytes], n: int) -> list[bytes]:
    return words if len(words) <= n else [words[i * len(words) // n] for i in range(n)]


def fit(labelled: DataFrame) -> bytes | None:
    """A trained network for the non-null ``lang`` values of ``labelled(doc_id, text, lang)``; None without any."""
    rows = training_words(labelled.where("text is not null and lang is not null")).toPandas()
    if rows.empty:
        return None
    rows = rows.sort_values(["lang", "word"])
    languages = sorted(rows["lang"].unique())
    network = ByteNetwork(languages)
    network.train(rows["word"].tolist(), rows["lang"].map(languages.index).to_numpy())
    return pickle.dumps(network)


def with_language(docs: DataFrame, model: bytes | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the pooled probability of that language.

    A text that is null or holds no letter, and every text if there is no
    model, gets ``und`` and score 0.  Existing columns of these names are
    replaced; all others stay.
    """
    docs = docs.drop("lang_pred", "score")

    @F.pandas_udf("lang_pred string, score double")
    def label(texts: pd.Series) -> pd.DataFrame:
        if model is None:
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0})
        names, scores = _labeller(model)(texts.tolist())
        return pd.DataFrame({"lang_pred": names, "score": scores})
    return docs.withColumn("__found", label("text")).select(*docs.columns, "__found.*")
