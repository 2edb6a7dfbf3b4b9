"""Personal data in documents: patterns, and a skip-chain conditional random field for what they miss.

Patterns find e-mail addresses, IP addresses, payment cards and telephone
numbers.  People also write the same number or address in forms that no
pattern accepts.  Every stretch of text that looks like an identifier is
therefore a node of a conditional random field; neighbours in the document are
linked, and so are nodes that hold the same digits or the same name, however
far apart.  Loopy message passing lets the labels of the pattern matches reach
their other forms.  Potentials come from counts over the whole corpus.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

KINDS = ("email", "ip", "card", "phone")
LABELS = (*KINDS, "none")
NONE = len(KINDS)

# The lookbehinds keep a search from starting again inside a run it has already refused.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
#: What may be an identifier: a name with a host, four numbers with dots, digits in groups of three, three and four with
#: or without a country, sixteen digits in fours, or at least seven digits in a row.
_CANDIDATE = re.compile(
    r"(?<![\w@.%+-])(?:[\w.%+-]{2,64}@[\w.-]{0,63}\w|[0-9]{1,3}(?:\.[0-9]{1,3}){3}|[0-9]{4}(?:[ -][0-9]{4}){3}"
    r"|(?:\+?[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-][0-9]{4}|[0-9]{7,19})(?![\w@])")

Span = tuple[int, int, int]


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: each domain takes the name before it, back to the previous address."""
    free = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            free = m.end()
            yield start, free


def may_hold(text: str) -> bool:
    return "@" in text or _DIGIT.search(text) is not None


def pattern_spans(text: str) -> list[Span]:
    """``(start, kind, end)`` of every pattern match, in order; ``kind`` is an index into ``KINDS``."""
    found = [(i, 0, j) for i, j in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14:
                digits = re.sub("[^0-9]", "", m[0])
                if len(digits) <= 19 and len(digits) >= 14 and _luhn(digits):
                    found.append((m.start(), 2, m.end()))
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(found)


class Nodes:
    """The nodes of one document: pattern matches with their label, and other candidates without."""

    def __init__(self, text: str, base: list[Span]):
        spans, end = [(i, j, kind) for i, kind, j in base], 0
        taken = sorted((i, j) for i, j, _ in spans)
        at = 0
        for m in _CANDIDATE.finditer(text):
            while at < len(taken) and taken[at][1] <= m.start():
                at += 1
            if at == len(taken) or taken[at][0] >= m.end():
                spans.append((m.start(), m.end(), NONE))
        self.spans = sorted(spans)
        self.label = [kind for _, _, kind in self.spans]
        words = [text[i:j] for i, j, _ in self.spans]
        keys = [w.partition("@")[0].lower() if "@" in w else "".join(_DIGIT.findall(w))[-9:] for w in words]
        self.shape = [self._shape(w) for w in words]
        self.links = [(0, n - 1, n) for n in range(1, len(words))]
        # A node is linked to a match that holds the same, or else to the node before it that does.
        last = {key: n for n, (key, label) in enumerate(zip(keys, self.label)) if label != NONE}
        matched = set(last)
        for n, (key, label) in enumerate(zip(keys, self.label)):
            if last.get(key, n) != n:
                self.links.append((1, last[key], n))
            if key not in matched:
                last[key] = n

    @staticmethod
    def _shape(word: str) -> str:
        """A coarse form of which there are few: signs used, number of digits and whether they pass the card test."""
        if "@" in word:
            return "@." if "." in word.partition("@")[2] else "@"
        digits = "".join(_DIGIT.findall(word))
        valid = "valid" if len(digits) >= 14 and _luhn(digits) else ""
        return "".join(c for c in "+(.- " if c in word) + str(min(20, len(digits))) + valid


def count_potentials(docs: DataFrame) -> dict[tuple[str, str, str], int]:
    """How often labels stand with shapes, and with each other over both kinds of link, in all of ``docs``.

    Shapes and labels are few, so the counts are a small table however many documents there are.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                if text and may_hold(text):
                    nodes = Nodes(text, pattern_spans(text))
                    counts.update(("shape", s, LABELS[k]) for s, k in zip(nodes.shape, nodes.label))
                    counts.update((("near", "same")[r], LABELS[nodes.label[a]], LABELS[nodes.label[b]])
                                  for r, a, b in nodes.links)
        yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["what", "a", "b", "n"])
    rows = docs.select("text").mapInPandas(run, "what string, a string, b string, n long")
    return {(r.what, r.a, r.b): r.n for r in rows.groupBy("what", "a", "b").agg(F.sum("n").alias("n")).collect()}


class Field:
    """Potentials of the random field, and message passing over the nodes of one document."""

    def __init__(self, counts: dict[tuple[str, str, str], int], trust: float = 2.0, agreement: float = 50.0):
        """``trust`` bounds how firmly a candidate's form alone speaks against any label;
        ``agreement`` is the number of agreeing pairs assumed beside those counted over skip links."""
        shapes: dict[str, np.ndarray] = defaultdict(lambda: np.array([1.0] * NONE + [5.0]))
        pairs = [np.ones((len(LABELS), len(LABELS))), np.ones((len(LABELS), len(LABELS))) + agreement * np.eye(len(LABELS))]
        for (what, a, b), n in counts.items():
            if what == "shape":
                shapes[a][LABELS.index(b)] += n
            elif NONE not in (LABELS.index(a), LABELS.index(b)):
                pairs[what == "same"][LABELS.index(a), LABELS.index(b)] += n
        self.unseen = np.array([-trust] * NONE + [0.0])
        self.unary = {s: np.log(c / c.max()).clip(-trust) for s, c in shapes.items()}
        self.pairs = []
        for table in pairs:
            joint = (table + table.T) / (2 * table.sum())
            self.pairs.append(np.log(joint / np.outer(joint.sum(1), joint.sum(0))))
        self.pairs[0] = self.pairs[0].clip(-0.2, 0.2)

    def marginals(self, nodes: Nodes, rounds: int = 12) -> np.ndarray:
        """Label probabilities of each node; pattern matches keep their label."""
        own = np.stack([self.unary.get(s, self.unseen) for s in nodes.shape])
        for n, label in enumerate(nodes.label):
            if label != NONE:
                own[n] = -50.0
                own[n, label] = 0.0
        if not nodes.links:
            return _normal(own)
        kind, a, b = (np.array(x) for x in zip(*nodes.links))
        source, target = np.concatenate((a, b)), np.concatenate((b, a))
        table, back = np.stack(self.pairs)[np.concatenate((kind, kind))], np.roll(np.arange(2 * len(a)), len(a))
        sent = np.zeros((len(source), len(LABELS)))
        for _ in range(rounds):
            belief = own.copy()
            np.add.at(belief, target, sent)
            into = (belief[source] - sent[back])[:, :, None] + table
            top = into.max(1, keepdims=True)
            new = (top + np.log(np.exp(into - top).sum(1, keepdims=True)))[:, 0]
            sent = 0.5 * sent + 0.5 * (new - new.max(1, keepdims=True))
        belief = own.copy()
        np.add.at(belief, target, sent)
        return _normal(belief)

    def spans(self, text: str | None) -> tuple[list[Span], list[Span]]:
        """Pattern matches, and those together with what the field adds."""
        if not text or not may_hold(text):
            return [], []
        base = pattern_spans(text)
        nodes = Nodes(text, base)
        if NONE not in nodes.label:
            return base, base
        found = self.marginals(nodes)
        added = [(i, int(p.argmax()), j) for (i, j, label), p in zip(nodes.spans, found)
                 if label == NONE and p[:NONE].max() > 0.5]
        return base, sorted(base + added)


def _normal(logs: np.ndarray) -> np.ndarray:
    p = np.exp(logs - logs.max(1, keepdims=True))
    return p / p.sum(1, keepdims=True)


def printed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{i}:{j}" for i, kind, j in spans)


def find(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base_spans`` and ``spans``, as ``kind:start:end`` joined by commas.

    Positions are code points, ends exclusive; spans come by start, then in
    the order of ``KINDS``.  ``base_spans`` are the pattern matches, ``spans``
    also what the random field adds.  Null and empty texts have none.  Existing
    columns of these names are replaced, all others stay.
    """
    field, docs = Field(count_potentials(docs)), docs.drop("base_spans", "spans")

    @F.pandas_udf("base_spans string, spans string")
    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([tuple(map(printed, field.spans(t))) for t in texts], columns=["base_spans", "spans"])
    return docs.withColumn("__found", run("text")).select(*docs.columns, "__found.*")


def mask(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, such as ``[email]``."""
    field = Field(count_potentials(docs))

    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: t if t is None else masked(t, field.spans(t)[1]))
    return docs.withColumn("text", run("text"))


def masked(text: str, spans: list[Span]) -> str:
    """Overlapping spans are replaced together, under the kind of the first."""
    out, at = [], 0
    for i, kind, j in spans:
        if i >= at:
            out += [text[at:i], f"[{KINDS[kind]}]"]
        at = max(at, j)
    return "".join(out) + text[at:]
