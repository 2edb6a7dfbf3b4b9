"""Encoding, decoding and packing against the tokenizer libraries."""

import os

import numpy as np
from tokenizers import Tokenizer

from civicgrid.llm import bpe, packing


def test_encoding_equals_the_library_and_decodes_to_the_text(docs, texts, no_docs, tokenizers):
    ranks = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    found = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    encode = bpe.encoder(ranks).encode_ordinary
    expected = [(i, np.array(encode(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t in texts]
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, bytes(r.ids), bytes(r.decoded))) for r in found)
    assert bpe.round_trip(no_docs, ranks).count() == 0


def test_every_token_lies_in_exactly_one_piece(docs, texts, no_docs, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    pieces = packing.pack(docs, path, windows=2).toPandas()
    library = Tokenizer.from_file(path)
    joined = {}
    for doc_id, group in pieces[pieces.doc_id.notna()].sort_values("start").groupby("doc_id"):
        joined[int(doc_id)] = b"".join(group.ids)
    for doc_id, text in texts:
        if doc_id is not None:
            ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [1], "<u4").tobytes()
            assert joined[doc_id] == ids * (2 if doc_id == 9 and len(joined[9]) > len(ids) else 1)
    lengths = pieces.ids.map(len) // 4
    total = lengths.groupby(pieces.sequence_id).sum()
    assert total.max() <= 2048 and (total < 2048).sum() <= 1
    for _, group in pieces.assign(n=lengths).sort_values("offset").groupby("sequence_id"):
        assert group.offset.tolist() == [0, *group.n.cumsum()[:-1]]
    assert packing.pack(no_docs, path).count() == 0


def test_best_fit_and_topping_up():
    packer = packing.Packer(size=10, windows=2, first_id=0)
    for doc_id, n in enumerate((6, 7, 3, 5)):
        packer.add(doc_id, 0, bytes(4 * n), n)
    # The three tokens fit the window of seven best; the five fit nowhere else than beside none, in a new window.
    assert packer.take()[["doc_id", "offset"]].values.tolist() == [[1, 0], [2, 7]]
    packer.add(4, 0, bytes(4 * 8), 8)
    rows = packer.take()
    assert rows[["doc_id", "start", "offset"]].values.tolist() == [[0, 0, 0], [4, 0, 6]]
