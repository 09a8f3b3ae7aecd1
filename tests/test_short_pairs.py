"""Pairs of short reads in a made-up genome with a repeat: the partner tells the copies apart."""

import random

from strandworks.plans.short import align_short_pairs

COMPLEMENT = str.maketrans("ACGTN", "TGCAN")


def test_partner_places_and_raises_a_mate(spark):
    rng = random.Random(4)
    draw = lambda n: "".join(rng.choice("ACGT") for _ in range(n))
    repeat = draw(300)
    genome = draw(2_000) + repeat + draw(2_000) + repeat + draw(2_000)
    mate = lambda at: genome[at:at + 100].translate(COMPLEMENT)[::-1]
    rows, units = [], []

    def pair(first, second, group):
        i = len(rows)
        for m, seq in enumerate((first, second), 1):
            rows.append(("f", i + m, f"p{i}", seq, "I" * len(seq), group))
            units.append(("f", i + m, "f", i, m))

    for i in range(40):
        at = rng.randrange(1_500)
        pair(genome[at:at + 100], mate(at + 200 + i % 9), None if i % 2 else "g")
    planted = {}
    for at, other in ((2_050, 1_850), (4_400, 4_200)):  # the second mate lies in a copy of the repeat
        planted[len(rows) + 2] = at
        pair(genome[other:other + 100], mate(at), None)
    damaged = list(mate(900))
    for i in range(3, 100, 12):  # beyond the budget of 5, so only the partner's window finds it
        damaged[i] = "A" if damaged[i] != "A" else "C"
    planted[len(rows) + 2] = 900
    pair(genome[700:800], "".join(damaged), "g")
    pair(repeat[:100], repeat[150:250].translate(COMPLEMENT)[::-1], "g")  # both copies fit equally
    rows.append(("f", 999, "alone", genome[3_000:3_100], "I" * 100, None))
    reads = spark.createDataFrame(rows, "file string, rec_no long, name string, seq string, qual string, read_group string")
    mates = spark.createDataFrame(units, "file string, rec_no long, unit_file string, unit_rec long, mate int")
    tiles = spark.createDataFrame([(0, 0, 0, genome)], "rid int, tile long, start long, seq string")
    contigs = spark.createDataFrame([(0, "c", len(genome))], "rid int, name string, len long")
    got = {r.rec_no: r for r in align_short_pairs(reads, mates, tiles, contigs).collect()}
    assert len(got) == len(rows)
    for rec, at in planted.items():
        r = got[rec]
        assert r.pos == at + 1 and r.mapq > 0 and r.flag & 2 and r.flag & 16 and r.tlen == -300, r
    assert got[1].mapq == 60 and got[1].pnext == got[2].pos and got[2].pnext == got[1].pos
    assert [got[len(rows) - 2 + i].mapq for i in (0, 1)] == [0, 0]
    assert got[999].pos == 3_001 and got[999].flag == 0
