"""Merging mates of made-up fragments."""

import random

from strandworks.operators.merging import COMPLEMENT, merge_overlapping_pairs, merge_pair

RNG = random.Random(3)
FRAGMENT = "".join(RNG.choice("ACGT") for _ in range(170))


def mates(fragment, n=100):
    return fragment[:n], fragment.translate(COMPLEMENT)[::-1][:n]


def test_overlapping_mates_give_back_the_fragment():
    for size in (100, 101, 130, 170):
        one, two = mates(FRAGMENT[:size])
        assert merge_pair(one, "I" * 100, two, "5" * 100)[::2] == (FRAGMENT[:size], "merged")


def test_better_base_wins_and_conflicts_are_refused():
    one, two = mates(FRAGMENT)
    wrong = "A" if one[90] != "A" else "C"
    seq, qual, status = merge_pair(one[:90] + wrong + one[91:], "I" * 90 + "#" + "I" * 9, two, "5" * 100)
    assert (seq, status) == (FRAGMENT, "merged") and qual[90] == chr(33 + 20 - 2)
    bad = one[:80] + one[80:90].translate(str.maketrans("ACGT", "CATG")) + one[90:]
    assert merge_pair(bad, "I" * 100, two, "I" * 100)[2] in ("conflict", "no_overlap")


def test_pairs_that_cannot_merge():
    one, two = mates(FRAGMENT)
    assert merge_pair(one, "I" * 100, one, "I" * 100)[2] == "no_overlap"
    assert merge_pair("AC" * 50, "I" * 100, "GT" * 50, "I" * 100)[2] in ("ambiguous", "short_fragment")
    short = FRAGMENT[:60]
    assert merge_pair(short + "T" * 40, "I" * 100, mates(short)[1] + "G" * 40, "I" * 100)[2] == "short_fragment"
    assert merge_pair(None, None, "", "")[2] == "no_overlap"


def test_table_of_pairs(spark):
    one, two = mates(FRAGMENT)
    rows = [("r", 0, "a", one, "I" * 100, two, "I" * 100), ("r", 1, "b", one, None, two, None)]
    table = spark.createDataFrame(rows, "run_id string, rec_no long, name string, seq1 string, qual1 string, seq2 string, qual2 string")
    got = {r.name: (r.seq, r.status) for r in merge_overlapping_pairs(table).collect()}
    assert got == {"a": (FRAGMENT, "merged"), "b": (None, "no_overlap")}
