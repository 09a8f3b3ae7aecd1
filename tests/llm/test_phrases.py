"""Phrases against a plain count of all of them; texts are made up."""

import random
import re
from collections import Counter

from strandworks.llm import phrases


def plain_phrases(rows, least, top):
    counts, sizes, out = {}, Counter(), []
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            own.update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    for lang, own in counts.items():
        found = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + n] for p, a in found.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * a >= 80 * found[p[i:i + n]]}
        rows = []
        for p in found.keys() - inside:
            score, k = min((2_000_000 * found[p] // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -found[p], " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, sizes[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(out)


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(phrases, "PHRASES_AT_ONCE", 4_000)
    rng = random.Random(2)
    words = ["the", "The", "a", "naïve", "x\x01y", "New", "York", "10", "é"] + [f"w{i}" for i in range(40)]
    rows = [(rng.choice(["en", "de", None, "und"]), "".join(rng.choice(words[:9] if rng.random() < 0.6 else words) + rng.choice([" ", " ", "\t ", " ", ". ", ",", "\r\n"])
                                                            for _ in range(rng.choice([0, 3, 60, 900])))) for _ in range(120)]
    rows += [("en", None), (None, ""), ("en", " . "), ("fr", "hot dog " * 3_000), ("fr", "hot dog " * 3_000)]
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, word string").repartition(5)
    for least, top in ((5, 20), (30, 2000)):
        got = sorted(tuple(r) for r in phrases.mine_phrases(frame, least, top).collect())
        assert got == plain_phrases(rows, least, top) and len(got) > 20


def test_no_rows(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).collect() == []
    assert phrases.mine_phrases(spark.createDataFrame([("en", "a b"), (None, None)], "lang string, text string")).collect() == []
