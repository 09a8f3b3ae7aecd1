"""SimHash groups against a brute-force comparison of all pairs."""

import random

import xxhash

from strandworks.llm import simhash


def plain_fingerprint(text, k=3):
    words = (text or "").translate({i: i + 32 for i in range(65, 91)})
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    words = [f"word{i}" for i in range(60)] + ["Élan", "a b", "X"]
    texts = {}
    for i in range(60):  # invented texts and slightly changed copies of them
        base = [rng.choice(words) for _ in range(rng.choice([2, 3, 30, 120]))]
        for j in range(3):
            copy = list(base)
            if j:
                copy[rng.randrange(len(copy))] = "changed"
            texts[i * 3 + j] = rng.choice([" ", "\n", "\t "]).join(copy)
    texts |= {500: None, 501: "", 502: " \n", 503: texts[0], 504: "One two"}
    docs = spark.createDataFrame([(k, v, "x") for k, v in texts.items()], "doc_id long, text string, fp string")
    got = {r.doc_id: r for r in simhash.simhash_groups(docs).collect()}
    prints = {k: plain_fingerprint(v) for k, v in texts.items()}
    assert {k: int(r.fingerprint, 16) for k, r in got.items()} == prints
    want = components(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {k: r.component_id for k, r in got.items()} == want
    assert len(set(want.values())) < len(want) - 3


def test_close_fingerprints_share_an_anchor():
    rng = random.Random(1)
    masks = {}
    for s, m in simhash.anchor_masks(2):
        masks.setdefault(s, []).append(m % 2**64)
    for _ in range(300):
        x = rng.getrandbits(64)
        y = x ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))
        near = [{w ^ m for m in masks[simhash.syndrome(w)]} for w in (x, y)]
        assert near[0] & near[1]
        assert all(simhash.syndrome(a) == 0 for a in near[0]) and len(near[0]) <= 33


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.simhash_groups(docs).collect() == []
