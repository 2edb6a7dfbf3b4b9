"""Merging pairs by a segment tree, spelling variants and the manifest, against libraries and plain versions."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civicgrid.llm import manifest, merge_tree, spelling


@pytest.fixture(scope="session")
def words_file(tokenizers):
    return os.path.join(tokenizers, "word_bpe_49k.json")


def test_ids_and_decoded_text_equal_the_library(spark, docs, texts, no_docs, words_file):
    library = Tokenizer.from_file(words_file)
    draw = random.Random(4)
    odd = ["".join(map(chr, range(0x250))) + " A\x85B\xa0C\x1cD", "a<|endoftext|>B <|startoftext|>", "été ẞ İ", "\x00\x85 x", "aaaaaaa'll 12²", "",
           "".join(draw.choice("abcdefgh") for _ in range(50_000))]
    rows = texts + [(100 + i, t) for i, t in enumerate(odd)]
    table = spark.createDataFrame([(i, t, "old") for i, t in rows], "doc_id long, text string, ids string")
    found = merge_tree.decode(merge_tree.encode(table, words_file), words_file).collect()
    expected = []
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((i, np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False)))
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, bytes(r.ids), r.decoded)) for r in found)
    digests = [(i, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(t.encode()).hexdigest()) for i, ids, t in expected]
    assert sorted(map(str, digests)) == sorted(str(tuple(r)) for r in merge_tree.round_trip(table, words_file).collect())
    assert merge_tree.round_trip(no_docs, words_file).count() == 0


def test_leftmost_lowest_rank_merges_first():
    rank = 1 << merge_tree.PLACE
    ranks = {(1, 1): 0, (1, 2): rank, (3, 2): 2 * rank}
    assert merge_tree.merge([1, 1, 1, 2], ranks, [3, 4, 5]) == [3, 4]
    assert merge_tree.merge([1, 1, 2], ranks, [3, 4, 5]) == [5]
    assert merge_tree.merge([7], ranks, []) == [7] and merge_tree.merge([], ranks, []) == []


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:])


def plain_variants(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 2 * counts[w] else None for w, b in best.items()}
    rows = []
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return sorted(rows)


def test_variants_match_comparison_of_all_words(spark):
    draw = random.Random(3)
    counts = {"".join(draw.choice("abé") for _ in range(draw.randint(2, 8))): draw.choice([3, 5, 7, 13, 29, 61, 200]) for _ in range(900)}
    table = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string")
    assert sorted(tuple(r) for r in spelling.variants(table).collect()) == plain_variants(counts)
    assert spelling.variants(table.where("false")).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    text = "NaÏve NAÏVE don't x1y буква straße"
    row = spark.createDataFrame([(text,), (None,)], "text string").select(spelling.runs_of_letters(F.col("text"))).collect()
    assert row[0][0] == ["naÏve", "naÏve", "don", "t", "x", "y", "straße"] and row[1][0] is None
    words = spark.createDataFrame([(w,) for w in ["abcde"] * 3 + ["abcd"] * 9 + ["vwxyz"] * 2 + [None] * 5], "word string")
    assert [tuple(r) for r in spelling.word_counts(words).collect()] == [("abcde", 3)]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(row, text):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)])


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i:i + 3]) for i in range(0, len(found[-1]), 3)])
    return found


def plain_manifest(rows, found):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, row_digest(r, r[4]))) for s in sources]
    trees = [levels([row_digest(r, r[4]) for r in rows]) for rows in own]
    top = levels([t[-1][0] for t in trees])
    out = []
    for k, (members, tree) in enumerate(zip(own, trees)):
        for i, row in enumerate(members):
            folded, proof = row_digest(row, found(row)), ""
            for steps, at in ((tree, i), (top, k)):
                for level in steps[:-1]:
                    first = at - at % 3
                    before, after = "".join(level[first:at]), "".join(level[at + 1:first + 3])
                    folded, proof, at = digest(before, folded, after), proof + before + after, at // 3
            out.append((row[0], tree[0][i], tree[-1][0], top[-1][0], proof, folded, folded == top[-1][0]))
    return sorted(out, key=str)


@pytest.mark.parametrize("count, sources", [(1, [None]), (27, ["x"]), (28, ["x", ""]), (700, [None, "", "é", "b", "b", "b", "a"])])
def test_proofs_match_a_plain_tree(spark, count, sources):
    draw = random.Random(count)
    rows = [(i * 7 - 5 if i % 50 else None, draw.choice(sources), "en", i if i % 3 else None, None if i % 11 == 0 else "t\n" * (i % 4) + str(i))
            for i in range(count)]
    rows += rows[1:2]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, lang string, n_chars int, text string, digest string")
    got = manifest.verify(table.repartition(3), F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
    expected = plain_manifest(rows, lambda r: r[4].replace("\n", "") if r[4] is not None and r[0] is not None and r[0] % 2 == 0 else r[4])
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected


def test_an_empty_table_has_no_proofs(spark):
    table = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars int, text string")
    assert manifest.verify(table, F.col("text")).count() == 0
