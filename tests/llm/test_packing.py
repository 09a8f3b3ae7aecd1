"""Packing: ids equal the tokenizer's own, pieces join to whole documents, sequences have no gaps."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from strandworks.llm import packing as p
from strandworks.llm.tokens import Encoder

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def own_ids(texts):
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.encode_special_tokens = True
    return [x.ids for x in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_encoder_equals_tokenizer():
    rng = random.Random(4)
    parts = ["word", "Élan", " ", "  ", "\n", "\t", "'s", "12", "...", " ", "\x1c", "don't", "<|endoftext|>", "日本", "a"]
    encoder = Encoder(open(FILE, encoding="utf-8").read())
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    texts += [" ".join(rng.choice(parts) for _ in range(30)) for _ in range(300)] + ["a  b", "a ", "\n ", " x", "\n  x"]
    assert [np.frombuffer(encoder.encode(t), "<u4").tolist() for t in texts] == own_ids(texts)


def test_bounds_and_best_fit():
    rng = np.random.default_rng(1)
    for high in (30, 60, 100):
        for _ in range(30):
            lengths = rng.integers(1, high + 1, rng.integers(1, 60))
            bins, room = p.best_fit_decreasing(lengths, 100)
            assert (np.bincount(bins, lengths) + room == 100).all() and (room >= 0).all()
            assert p.least_bins(lengths, 100) <= len(room)
    assert p.least_bins(np.array([51] * 7 + [10]), 100) == 7
    assert p.least_bins(np.array([34] * 9), 100) == 5


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(p, "GROUP_ROWS", 60)
    rng = random.Random(8)
    texts = [" ".join(rng.choice(["alpha", "be", "gamma,", "x1"]) for _ in range(rng.choice([1, 9, 70, 400]))) for _ in range(300)]
    texts += [None, "", "same text", "same text", " ", "long " * 3000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = p.pack_documents(docs, FILE, 256).collect()
    sequences, pieces = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append(r)
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 256
    for i, ids in enumerate(own_ids(texts)):
        ids, own = [*ids, 0], sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and own[0].start == 0
        assert len(own) == -(-len(ids) // 256) and all(r.length == 256 for r in own[1:])
        for r in own:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes())
        assert sum(r.length for r in own) == len(ids)
    assert len(sequences) <= 1.03 * p.least_bins(np.array([r.length for r in rows]), 256)


def test_empty_table(spark):
    assert p.pack_documents(spark.createDataFrame([], "doc_id long, text string"), FILE).collect() == []
