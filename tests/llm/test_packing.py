"""Packing: ids against the tokenizer itself, and places that fill sequences without overlap."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfwise.llm import jobs, packing

SCHEMA = "doc_id long, text string, length int, sequence_id string"


@pytest.fixture(scope="module")
def texts():
    random = np.random.default_rng(6)
    odd = [None, "", " ", "   ", "a", " a  b", "a \n b\n\n  c ", "x  y   z", "\x1c  é😀 \x85 ", "<|endoftext|> a", "don't  we'll", "a\t b\r\n "]
    texts = odd + [" ".join(random.choice(["pack", "gap", "12", "é", "…"], random.integers(1, 400))) for _ in range(150)]
    return dict(enumerate([*texts, "word " * 5000, "tokens, " * 1024, "end" + " x" * 2046, "end" + " x" * 2047]))


def test_pieces_hold_the_ids_of_the_tokenizer(spark, texts):
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in texts.items()], SCHEMA).repartition(3)
    packed = packing.pack_pieces(packing.encode_pieces(docs, jobs.token_ranks(), 512), 512).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for k, text in texts.items():
        own = sorted((r for r in packed if r.doc_id == k), key=lambda r: r.piece)
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == ids
        assert [r.piece for r in own] == list(range(len(own)))
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert all(r.length == 512 for r in own[1:]) and all(4 * r.length == len(r.ids) for r in own)
    _check_places(packed, 512)
    sequences = packing.packed_sequences(packing.pack_pieces(packing.encode_pieces(docs, jobs.token_ranks(), 512), 512)).collect()
    assert sum(len(s.ids) for s in sequences) == sum(len(r.ids) for r in packed)
    assert all(len(s.ids) == 4 * sum(p.length for p in s.pieces) for s in sequences)


def _check_places(packed, capacity):
    sequences = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= capacity
    return len(sequences)


def _sequences_of_large(sizes, capacity):
    """The fewest sequences for the pieces above a third, which no packing of all pieces can do without."""
    large, n = sorted(s for s in sizes if 3 * s > capacity), 0
    while large:
        if large[0] + large.pop() <= capacity and large:
            large.pop(0)
        n += 1
    return n


def test_small_pieces_leave_hardly_a_gap():
    random = np.random.default_rng(8)
    sizes, n = np.unique(np.minimum(random.geometric(0.004, 20_000), 2048), return_counts=True)
    rows = packing.plan_sequences(dict(zip(sizes.tolist(), n.tolist())))
    assert len(rows) < 11 * 3 * 2048
    length, since, first, each, _ = rows.T
    last = np.append(length[1:] != length[:-1], True)
    end = np.where(last, n[np.searchsorted(sizes, length)], np.append(since[1:], 0))
    sequences = (first + (end - since) // each).max()
    assert (sizes @ n) / 2048 <= sequences <= 1.001 * (sizes @ n) / 2048 + 2


@pytest.mark.parametrize("group", [200_000, 7])
def test_few_sequences(spark, group, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", group)
    random = np.random.default_rng(7)
    sizes = np.concatenate((random.integers(1, 101, 2000), np.full(900, 34), np.full(300, 50), [100, 100, 1]))
    rows = spark.createDataFrame([(k, 0, int(n)) for k, n in enumerate(sizes)] + [(0, 0, int(sizes[0]))], "doc_id long, piece int, length long")
    packed = packing.pack_pieces(rows, 100).collect()
    assert len(packed) == len(sizes) + 1
    assert _check_places(packed, 100) == _sequences_of_large([*sizes, sizes[0]], 100)


def test_no_documents(spark):
    assert packing.pack_pieces(packing.encode_pieces(spark.createDataFrame([], SCHEMA), jobs.token_ranks())).isEmpty()
