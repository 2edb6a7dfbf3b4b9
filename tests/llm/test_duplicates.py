"""Near-duplicate texts and embeddings, repeated passages and winnowing, against plain versions of each rule."""

import hashlib
import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from civicgrid.llm import embeddings, links, simhash, substrings, winnowing

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def components(linked):
    labels = np.arange(len(linked))
    while True:
        new = np.where(linked, labels[None], len(linked)).min(1)
        if (new == labels).all():
            return labels
        labels = new


def plain_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_match_plain_comparison(docs, texts):
    got = sorted(tuple(r) for r in simhash.near_duplicates(docs).where("doc_id is not null").collect())
    rows = [(i, plain_fingerprint(t)) for i, t in texts if i is not None]
    codes = np.array([f for _, f in rows], np.uint64)
    labels = components(np.bitwise_count(codes[:, None] ^ codes[None]) <= 4)
    assert got == sorted((i, f"{f:016x}", rows[k][0]) for (i, f), k in zip(rows, labels))


def test_index_finds_every_close_pair():
    draw = random.Random(5)
    centres = [draw.getrandbits(64) for _ in range(150)]
    codes = {c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 5))) for c in centres for _ in range(8)}
    found, labels = simhash.linked_groups(np.array(sorted(codes), np.uint64), 4)
    assert (labels == components(np.bitwise_count(found[:, None] ^ found[None]) <= 4)).all()


def test_hot_cells_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL", 16)
    draw = random.Random(2)
    codes = sorted({draw.getrandbits(10) | 1 << 40 for _ in range(300)})
    found = simhash.fingerprint_links(spark.createDataFrame([(c,) for c in codes], "code long"))
    roots = links.connected_components(found)
    assert roots.count() == len(codes) - 1 and {r.root for r in roots.collect()} == {codes[0]}


def test_one_document_of_each_group_stays(docs, no_docs):
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {0, 3, 6} <= ids and not {1, 2, 5, 8} & ids
    assert simhash.near_duplicates(no_docs).count() == 0


def test_repeated_ids_lose_no_group_and_keep_no_copy(spark):
    first, second = " ".join(f"a{i}" for i in range(60)), " ".join(f"b{i}" for i in range(60))
    rows = [(5, first), (5, first), (5, second), (3, second), (7, first), (None, first)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id int, text string, text_hash int")
    kept = simhash.drop_near_duplicates(docs)
    assert sorted(kept.select("doc_id", "text").collect(), key=str) == sorted(
        [(3, second), (5, first), (None, first)], key=str) and kept.columns == docs.columns


def test_components_of_a_long_chain(spark):
    rows = [(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (None, 3)]
    found = {r.node: r.root for r in links.connected_components(spark.createDataFrame(rows, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {101: 100}


def test_repeated_passages_match_plain_windows(docs, texts, no_docs):
    first = {}
    rows = [(i, WORD.findall(t or "")) for i, t in texts if i is not None]
    for i, words in rows:
        for k in range(len(words) - 12):
            window = tuple(words[k:k + 13])
            first[window] = min(first.get(window, i), i)
    expected = []
    for i, words in rows:
        gone = set()
        for k in range(len(words) - 12):
            if first[tuple(words[k:k + 13])] < i:
                gone.update(range(k, k + 13))
        expected.append((i, len(words), len(gone), [w for k, w in enumerate(words) if k not in gone]))
    kept = substrings.remove_repeats(docs)
    got = [(r.doc_id, r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in kept.collect()]
    assert sorted(x for x in got if x[0] is not None) == sorted(expected)
    assert [x[2] for x in got if x[0] is None] == [0]
    assert substrings.remove_repeats(no_docs).count() == 0


def test_chunks_follow_ids_with_gaps_and_hold_equal_loads(spark):
    ids = [-2**63, *range(3000), *range(10**12, 10**12 + 3000), 2**62 + 1, 2**62 + 2, 2**63 - 1]
    docs = spark.createDataFrame([(i, "x" * (20_000 if 500 <= i < 550 else 10)) for i in ids], "doc_id long, text string")
    rows = docs.select("doc_id", substrings.load().alias("load"), substrings.place_by_id(docs, 20).alias("at")).orderBy("doc_id").toPandas()
    loads = rows.groupby("at")["load"].sum()
    assert rows["at"].is_monotonic_increasing and rows["at"].min() >= 0
    assert len(loads) >= 15 and loads.max() <= 2 * rows["load"].sum() / 20


def test_buckets_follow_ids_with_gaps_and_extremes(spark, monkeypatch):
    monkeypatch.setattr(winnowing, "SLICES", 4)
    ids = [-2**63, *range(1000), *range(10**12, 10**12 + 1000), 2**63 - 1]
    docs = spark.createDataFrame([(i, "") for i in ids], "doc_id long, text string")
    placed = docs.select("doc_id", winnowing.place_by_id(docs, 20).alias("at")).orderBy("doc_id").toPandas()["at"]
    assert placed.is_monotonic_increasing and placed.min() >= 0 and placed.value_counts().max() <= 600


def test_cut_keeps_line_breaks():
    assert substrings._cut("a b\nc  d\ne", np.array([False, True, False, True, False])) == "a c  e"


def test_edited_texts_and_match_guarantee(spark, docs, texts, no_docs):
    rows = sorted(((i, t or "") for i, t in texts), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    following = [t for _, t in rows[1:] + rows[:1]]
    expected = [(i, len(t), hashlib.sha256((t[:len(t) - len(t) // 2] + n[:len(t) // 2]).encode()).hexdigest())
                for (i, t), n in zip(rows, following)]
    found = winnowing.edited_fingerprints(docs).collect()
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, r.n_chars, r.edited_sha256)) for r in found)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found)
    assert len({r.fingerprint for r in found if r.doc_id in (3, 5, None)}) == 1
    assert winnowing.edited_fingerprints(no_docs).count() == 0

    shared = " ".join(f"s{i}" for i in range(winnowing.GRAM + winnowing.WINDOW - 1))
    pair = spark.createDataFrame([("p q r " + shared + " t u",), ("v " + shared + " w x y z",)], "text string")
    a, b = (set(r.h) for r in winnowing.with_selected(pair, "text", "s").select(winnowing.hashes("s").alias("h")).collect())
    assert a & b


def test_short_texts_share_hashes_with_their_edits(spark):
    # Made-up texts of 12 to 18 words, no two alike.
    rows = [(i, " ".join(f"w{i:02}x{k:02}" for k in range(12 + i % 7))) for i in range(40)]
    found = winnowing.edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 40 and all(r.near_edited > 0 and r.near_next == 0 for r in found)


def test_next_document_of_sparse_ids(spark):
    ids = [None, *(i * 10**12 + i % 7 for i in range(-100, 200))]
    docs = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string").repartition(5)
    assert 2 <= docs.select(winnowing.bucket(docs, 50)).distinct().count() <= 8
    found = {r.text: r.next.text for r in winnowing.with_next(docs, ["text"], rows_per_bucket=50).collect()}
    assert found == {f"t{i}": f"t{n}" for i, n in zip(ids, ids[1:] + ids[:1])}


def plain_winnowing(text):
    """``(position, hash)`` of each kept hash, taken window by window."""
    words = [h % winnowing.PRIME for h in (
        xxhash.xxh64_intdigest(w.encode(), 42) - (1 << 64) * (xxhash.xxh64_intdigest(w.encode(), 42) >> 63) for w in WORD.findall(text))]
    grams = [(a * winnowing.RADIX + b) % winnowing.PRIME for a, b in zip(words, words[1:])]
    kept = []
    for k in range(max(1, len(grams) - winnowing.WINDOW + 1)):
        window = grams[k:k + winnowing.WINDOW]
        at = max(i for i, h in enumerate(window) if h == min(window)) + k
        if (at, grams[at]) not in kept:
            kept.append((at, grams[at]))
    return kept


def test_fingerprints_match_plain_winnowing(spark):
    draw = random.Random(8)
    texts = [" ".join(draw.choice("abcd") for _ in range(n)) for n in (2, 3, 4, 5, 6, 9, 40, 200)] + ["a " * 50]
    frame = winnowing.with_selected(spark.createDataFrame([(t,) for t in texts], "text string"), "text", "s").select(
        "text", winnowing.positions("s").alias("p"), F.transform("s", lambda x: F.shiftright(x, 32)).alias("h"),
        winnowing.printed("s").alias("printed"))
    for row in frame.collect():
        expected = plain_winnowing(row.text)
        assert list(zip(row.p, row.h)) == expected
        gaps = [p - q for (p, _), q in zip(expected, [0, *(p for p, _ in expected)])]
        assert row.printed == "".join(f"{h:08x}{gap:x}" for (_, h), gap in zip(expected, gaps)).upper()


def test_embeddings_match_all_pairs(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(30, 24))
    vectors = [(c + draw.normal(scale=0.25, size=24)).astype(float).tolist() for c in centres for _ in range(6)]
    vectors += [vectors[3], vectors[3], [2 * x for x in vectors[3]]]
    broken = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [float("inf")] + [1.0] * 23]
    rows = [(i, v, "x") for i, v in enumerate(vectors + broken)] + [(None, vectors[0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links string")
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    labels = components(near)
    expected = [(i, int(near[i].sum()) - 1, int(labels[i]), i == labels[i]) for i in range(len(vectors))]
    expected += [(i, 0, i, True) for i in range(len(vectors), len(vectors) + len(broken))]
    got = [tuple(r) for r in embeddings.near_duplicates(table).collect()]
    assert sorted(r for r in got if r[0] is not None) == expected
    assert [r for r in got if r[0] is None] == [(None, 0, None, False)]
    assert embeddings.near_duplicates(table.where("false")).count() == 0


def test_tiles_find_the_same_links(spark, monkeypatch):
    draw = np.random.default_rng(9)
    rows = [(i, (draw.normal(size=3)).tolist()) for i in range(200)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = sorted(map(tuple, embeddings.near_duplicates(table).collect()))
    monkeypatch.setattr(embeddings, "TILE_BYTES", 40 * 3 * 8)
    assert sorted(map(tuple, embeddings.near_duplicates(table).collect())) == whole


def test_pairs_are_compared_in_steps_without_losing_one():
    draw = np.random.default_rng(6)
    units = np.repeat(draw.normal(size=(150, 50)), 4, axis=0) + draw.normal(scale=0.3, size=(600, 50))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    blocks = embeddings.compare(units, units, embeddings.principal_axes(units), 0.9, same=True)
    found = {(int(i), int(j)) for rows, others in blocks for i, j in zip(rows, others)}
    assert found == {(int(i), int(j)) for i, j in zip(*np.nonzero(np.triu(units @ units.T >= 0.9, 1)))} and len(found) > 200
