"""Trained operators: quality, language, word probabilities and personal data."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from civicgrid.llm import hmm, language, personal_data, quality

# Invented words of two invented languages.
NORTH, SOUTH = ["skarn", "vold", "hjem", "grund", "stokk"], ["palo", "mirea", "sueno", "tavola", "cielo"]


def made_up(n):
    draw = np.random.default_rng(3)
    return [(i, " ".join(draw.choice((NORTH, SOUTH)[i % 2], 30)), ("no", "so")[i % 2]) for i in range(n)]


def test_language_is_right_on_unseen_documents(spark, docs, no_docs):
    rows = spark.createDataFrame(made_up(200), "doc_id long, text string, lang string")
    model = language.fit(rows.where("doc_id < 150"))
    found = language.with_language(rows.where("doc_id >= 150"), model)
    assert found.where("lang <> lang_pred").count() == 0 and found.where("score < 0.5 or score > 1").count() == 0
    odd = language.with_language(docs, model)
    assert odd.count() == docs.count()
    assert {r.lang_pred for r in odd.where("doc_id < 3").collect()} == {"und"}
    assert language.fit(rows.where("false")) is None
    assert {r.lang_pred for r in language.with_language(docs, None).collect()} == {"und"}
    assert language.with_language(no_docs, model).count() == 0


def test_gradients_equal_finite_differences():
    network = language.ByteNetwork(["a", "b"], hidden=3, width=2)
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    codes, target = np.array([[1, 2, 3], [3, 1, 1]], np.uint8), np.array([0, 1])

    def loss():
        p = network.label(codes)
        return -np.log(p[:, np.arange(2), target]).mean()
    found = network.gradients(codes, target)
    for name, at in (("f_h", (1, 4)), ("b_h", (0, 8)), ("f_in", (1, 2)), ("embed", (1, 0)), ("out", (4, 1)), ("b_b", (5,))):
        kept = network.p[name][at]
        network.p[name][at] = kept + 1e-3
        up = loss()
        network.p[name][at] = kept - 1e-3
        down = loss()
        network.p[name][at] = kept
        assert found[name][at] == pytest.approx((up - down) / 2e-3, rel=0.05, abs=1e-4)


def test_quality_separates_held_out_rows(spark, docs, no_docs):
    rows = [(i, t if i % 3 else "buy!! now!! " * 12) for i, t, _ in made_up(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, _ in rows if i < 200] + [(None, 1), (5, None)],
                                   "doc_id long, quality int")
    found = quality.score_quality(table, labels).where("doc_id >= 200")
    assert found.where(F.col("predicted") != (F.col("doc_id") % 3 > 0).cast("int")).count() == 0
    scores = [r.score for r in quality.score_quality(docs, labels).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    assert {r.score for r in quality.score_quality(docs, labels.where("false")).collect()} == {0.5}
    assert quality.score_quality(no_docs, labels).count() == 0


def test_pairs_learn_what_single_features_cannot():
    draw = np.random.default_rng(0)
    x = draw.uniform(size=(4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.train(x[:3000], y[:3000], pairs=2)
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9


def test_word_probabilities(spark, docs, texts, no_docs):
    found = hmm.score(docs, F.col("doc_id") != 12).collect()
    counts = Counter(w for i, t in texts if i not in (12, None) for w in hmm.words_of(t))
    total, room = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    expected = sorted((i, len(hmm.words_of(t)), sum(w in counts for w in hmm.words_of(t)), total,
                       round(sum(np.log10((counts[w] + 1) / room) for w in hmm.words_of(t)), 4))
                      for i, t in texts if i is not None)
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4))
                  for r in found if r.doc_id is not None) == expected
    assert all(r.score < 0 for r in found)
    assert hmm.score(no_docs, F.lit(True)).count() == 0
    rows = spark.createDataFrame(made_up(200), "doc_id long, text string, lang string")
    unseen = hmm.score(rows, F.col("doc_id") < 150).where("doc_id >= 150").agg(F.sum("score"), F.sum("base_score")).first()
    assert unseen[0] > unseen[1]


def test_forward_recursion_sums_over_all_paths():
    draw = np.random.default_rng(1)
    chain = hmm.Chain.fitted(draw.uniform(size=hmm.STATES + hmm.STATES ** 2 + hmm.KINDS * hmm.STATES))
    sequences = [np.array([3, 1, 4]), np.array([7])]
    one = (chain.start * chain.emit[7]).sum()
    three = np.einsum("a,a,ab,b,bc,c->", chain.start, chain.emit[3], chain.move, chain.emit[1], chain.move, chain.emit[4])
    assert np.exp(hmm.log_likelihoods(chain, sequences)) == pytest.approx([three, one])
    before = hmm.log_likelihoods(chain, sequences * 50).sum()
    better = hmm.Chain.fitted(hmm.expected_counts(chain, sequences * 50))
    assert hmm.log_likelihoods(better, sequences * 50).sum() > before


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
PARTS = ["a", "@", ".", "1", "4", "+", "-", " ", "(", ")", "b.c", "@x.y", "0", "12.3.4.5", "4111 1111 1111 1111", "é"]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=25).map("".join))
def test_patterns_match_their_plain_form(text):
    found = personal_data.pattern_spans(text)
    assert [(i, j) for i, k, j in found if k == 0] == [m.span() for m in EMAIL.finditer(text)]
    assert [(i, j) for i, k, j in found if k == 1] == [
        m.span() for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]


@pytest.mark.parametrize("links", [[(0, 0, 1), (0, 1, 2)], [(0, 0, 1), (1, 0, 2), (1, 0, 3)], [(0, 0, 1), (0, 1, 2), (1, 0, 2)]])
def test_marginals_match_all_labellings(links):
    size, labels = 1 + max(b for _, _, b in links), len(personal_data.LABELS)
    # Counts made up for the test: "7" is seen under two labels, "9" never.
    field = personal_data.Field({("shape", "7", "phone"): 4, ("shape", "7", "none"): 5, ("same", "phone", "phone"): 9,
                                 ("near", "email", "phone"): 3})
    nodes = personal_data.Nodes("", [])
    nodes.shape, nodes.links = ["7", "9", "7", "9"][:size], links
    nodes.label = [personal_data.KINDS.index("phone"), *[personal_data.NONE] * (size - 1)]
    total = np.zeros((size, labels))
    for labelling in np.ndindex(*[labels] * size):
        if labelling[0] == nodes.label[0]:
            score = sum(field.unary.get(s, field.unseen)[k] for s, k in list(zip(nodes.shape, labelling))[1:])
            score += sum(field.pairs[kind][labelling[a], labelling[b]] for kind, a, b in links)
            total[range(size), labelling] += np.exp(score)
    loop = len(links) >= size
    assert field.marginals(nodes, rounds=40) == pytest.approx(total / total.sum(1, keepdims=True), abs=0.05 if loop else 1e-6)


def test_other_forms_of_a_match_are_found(spark, docs, no_docs):
    # An invented person's contact data.
    text = "Call +1 (477) 555-0197. Later 477-555-0197. Write jo@mail.example.com or jo@mail now. Order 1234567."
    table = spark.createDataFrame([(1, text), (2, "Version 2.0 of 2024, 1,234 items"), (3, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in personal_data.find(table).collect()}
    assert rows[1].base_spans == "phone:5:22,email:50:69"
    assert rows[1].spans == "phone:5:22,phone:30:42,email:50:69,email:73:80"
    assert rows[2].spans == rows[3].spans == rows[3].base_spans == ""
    masked = {r.doc_id: r.text for r in personal_data.mask(table).collect()}
    assert masked[1] == "Call [phone]. Later [phone]. Write [email] or [email] now. Order 1234567." and masked[3] is None
    assert personal_data.find(docs).count() == docs.count() and personal_data.find(no_docs).count() == 0
