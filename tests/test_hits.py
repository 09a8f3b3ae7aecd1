"""Near-identical hits and hits on both sides of a long gap, on made-up reads and genomes."""

import random

import pytest

from strandworks.plans.align import AlignOptions, align_hits, dedup_hits

SCHEMA = "file string, rec_no long, rid int, is_rev boolean, score int, qb int, qe int, rb long, re long, cigar string, nm int, md string"


def hit(rec_no, score, qb, qe, rb, re, rid=0, is_rev=False):
    return ("f", rec_no, rid, is_rev, score, qb, qe, rb, re, f"{qe - qb}M", 0, "")


def plain_dedup(rows, overlap=0.95):
    kept = []
    for row in sorted(rows, key=lambda r: (-r[4], r[5:])):
        def same(other, start, end):
            shared = min(row[end], other[end]) - max(row[start], other[start])
            return shared > overlap * min(row[end] - row[start], other[end] - other[start])
        if not any(row[:4] == other[:4] and same(other, 5, 6) and same(other, 7, 8) for other in kept):
            kept.append(row)
    return kept


def test_the_better_of_two_hits_that_differ_by_a_few_end_bases_stays(spark):
    best, other, strand = hit(1, 95, 0, 100, 500, 600), hit(1, 90, 3, 100, 503, 600), hit(1, 90, 3, 100, 503, 600, is_rev=True)
    elsewhere, half = hit(1, 95, 0, 100, 9000, 9100), hit(1, 50, 50, 100, 600, 650)
    rows = [other, best, best, strand, elsewhere, half]
    got = dedup_hits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == sorted([best, strand, elsewhere, half])
    assert dedup_hits(spark.createDataFrame([], SCHEMA)).collect() == []


def test_dedup_equals_a_plain_loop(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        qb, rb = rng.randrange(8), rng.randrange(3) * 60 + rng.randrange(8)
        n = rng.choice([20, 90, 100])
        rows.append(hit(i % 40, i, qb, qb + n, rb, rb + n + rng.randrange(3), is_rev=rng.random() < 0.2))
    got = dedup_hits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == sorted(plain_dedup(rows))


@pytest.mark.parametrize("reverse", [False, True])
def test_a_long_deletion_gives_one_hit(spark, reverse):
    rng = random.Random(7)
    seq = "".join(rng.choice("ACGT") for _ in range(6000))
    read = lambda parts: "".join(seq[a:b] for a, b in parts)
    turn = lambda s: s[::-1].translate(str.maketrans("ACGT", "TGCA")) if reverse else s
    texts = [turn(read([(1000, 1300), (1450, 1750)])), turn(read([(1000, 1300), (4000, 4300)])), turn(read([(2000, 2250), (2310, 2500)])),
             turn(read([(1000, 1060), (1200, 1300)]))]
    reads = spark.createDataFrame([("f", i, f"r{i}", s, None, None) for i, s in enumerate(texts)],
                                  "file string, rec_no long, name string, seq string, qual string, read_group string")
    tiles = spark.createDataFrame([(0, "chr", 0, 0, seq)], "rid int, name string, tile int, start long, seq string")
    contigs = spark.createDataFrame([(0, "chr", len(seq))], "rid int, name string, len long")
    hits = {}
    for h in align_hits(reads, tiles, AlignOptions(), contigs=contigs, ranked=False)[1].collect():
        hits.setdefault(h.rec_no, []).append((h.rb, h.re, h.score))
    assert hits[0] == [(1000, 1750, 600 - 6 - 150)]  # one deletion of 150 bases
    assert sorted(h[:2] for h in hits[1]) == [(1000, 1300), (4000, 4300)]  # too far apart
    assert hits[2] == [(2000, 2500, 440 - 6 - 60)]
    assert all(h[2] <= 100 for h in hits[3])  # the gap would cost more than the short part is worth
