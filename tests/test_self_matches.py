"""Repeat lengths of a made-up genome against a search through all of its substrings."""

import random
from collections import Counter

import pytest

from strandworks.operators import self_matches

COMPLEMENT = str.maketrans("ACGTN", "TGCAN")


def plain_lengths(contigs, cap=255):
    def often(n):
        seen = Counter()
        for c in contigs:
            for i in range(len(c) - n + 1):
                if set(c[i:i + n]) <= set("ACGT"):
                    seen[c[i:i + n]] += 1
        return {x for x in seen if seen[x] + seen[x.translate(COMPLEMENT)[::-1]] > 1}

    longest = [[0] * len(c) for c in contigs]
    for n in range(1, cap + 1):
        repeated = often(n)
        if not repeated:
            break
        for c, own in zip(contigs, longest):
            for i in range(len(c) - n + 1):
                if c[i:i + n] in repeated:
                    own[i:i + n] = [n] * n
    return Counter(n for own in longest for n in own)


@pytest.mark.parametrize("width", [300, 10_000])
def test_lengths_equal_a_plain_search(spark, monkeypatch, width):
    monkeypatch.setattr(self_matches, "TILE_WIDTH", width)
    rng = random.Random(width)
    draw = lambda n: "".join(rng.choice("ACGT") for _ in range(n))
    long, some = draw(290), draw(60)
    contigs = [draw(200) + long + draw(90) + some + "NN" + draw(30) + long[:250] + "A" * 40,
               draw(5) + long.translate(COMPLEMENT)[::-1] + "R" + draw(77) + some[5:50] + "GAATTCGAATTC" + draw(33), "ACG", "N"]
    rows = [(i, at // width, at, c[at:at + width]) for i, c in enumerate(contigs) for at in range(0, len(c), width)]
    tiles = spark.createDataFrame(rows, "rid int, tile long, start long, seq string").repartition(3)
    got = {r.len: r.n_bases for r in self_matches.genome_self_match_lengths(tiles).collect()}
    assert got == dict(plain_lengths(contigs)) and got[255] > 500


def test_no_repeats(spark):
    tiles = spark.createDataFrame([(0, 0, 0, "AN")], "rid int, tile long, start long, seq string")
    assert [tuple(r) for r in self_matches.genome_self_match_lengths(tiles).collect()] == [(0, 2)]
    assert self_matches.genome_self_match_lengths(tiles.limit(0)).collect() == []
