"""Text sketches against plain comparison of sets; all texts are made up."""

import random

import numpy as np

from strandworks.llm import text_sketches as t


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def test_differences_equal_those_of_sets():
    rng = random.Random(1)
    words = [[f"w{rng.randrange(90)}" for _ in range(rng.choice([0, 1, 5, 80, 3000]))] or ["x"] for _ in range(60)]
    old = [None, "", "same", *(" ".join(w) for w in words), "a\nb\na\na\n"]
    new = ["", None, "same", *(edited(rng, w, rng.choice([0, 1, 20])) for w in words), "a\nb\na\n"]
    a, b = t.Paragraphs(old), t.Paragraphs(new)
    pair, digest, sign = t.differences(a, b, len(old))
    alike = t.likeness(a, b, len(old))
    for i in range(len(old)):
        one, other = set(a.digest[a.text == i].tolist()), set(b.digest[b.text == i].tolist())
        assert len(one) == a.counts[i] and len(other) == b.counts[i]
        assert sorted(digest[(pair == i) & (sign == 1)].tolist()) == sorted(one - other)
        assert sorted(digest[(pair == i) & (sign == -1)].tolist()) == sorted(other - one)
        assert np.isclose(alike[i], len(one & other) / len(one | other) if one | other else 1)


def test_paragraphs_hold_all_bytes():
    texts = ["Élan vital\r\n\n  two  ", None, "", "x" * 70_000 + " y", "\n", "a b c " * 30_000]
    found = t.Paragraphs(texts)
    assert found.starts.tolist() == [0, *found.ends[:-1].tolist()] and found.ends[-1] == len("".join(x or "" for x in texts).encode())
    assert found.counts[[1, 2]].tolist() == [0, 0]


def test_sketches_that_are_too_small_say_so():
    small = t.sketch(t.Paragraphs(["a " * 5_000, "one line"]), 2)
    *_, done = small.peel()
    assert done.tolist() == [False, True]


def test_rows(spark):
    rows = [(1, "one two three", "one two four", 0), (1, "one two three", "one two three", 0), (None, None, "", 1), (2, "", "z", None)]
    frame = spark.createDataFrame(rows, "id int, text string, edited string, fingerprint int")
    got = sorted((r.id or 0, round(r.edited_likeness, 3), r.fingerprint == r.edited_fingerprint) for r in t.fingerprint_versions(frame, "id", "text", ["edited"]).collect())
    assert got == [(0, 1.0, True), (1, 0.5, False), (1, 1.0, True), (2, 0.0, False)]
    changes = sorted(tuple(r) for r in t.changed_paragraphs(frame.where("id is not null"), "id", "text", "edited").collect())
    assert changes == [(1, "added", 8, "four"), (1, "removed", 8, "three"), (2, "added", 0, "z")]
    assert t.fingerprint_versions(frame.limit(0), "id", "text", ["edited"]).collect() == []
