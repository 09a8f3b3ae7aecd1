"""Additional seeds against counts in a made-up genome."""

import random

from strandworks.operators.reseeding import reseed_smems, seed_loci
from strandworks.operators.seeds import build_seed_index, exact_matches, find_smems
from strandworks.plans.align import align_hits

COMPLEMENT = str.maketrans("ACGT", "TGCA")


def test_hidden_places_are_seen(spark):
    rng = random.Random(5)
    draw = lambda n: "".join(rng.choice("ACGT") for _ in range(n))
    unit, common = draw(120), draw(45)
    rival = unit[:30] + ("A" if unit[30] != "A" else "C") + unit[31:]  # differs at one base
    genome = draw(300) + unit + draw(200) + rival.translate(COMPLEMENT)[::-1] + "".join(draw(60) + common for _ in range(25)) + draw(300)
    reads = [unit[10:110], draw(20) + common + genome[:40], genome[100:201]]
    frame = spark.createDataFrame([("f", i, f"r{i}", r, "I" * len(r), None) for i, r in enumerate(reads)],
                                  "file string, rec_no long, name string, seq string, qual string, read_group string")
    tiles = spark.createDataFrame([(0, 0, 0, genome)], "rid int, tile long, start long, seq string")
    matches = exact_matches(frame, build_seed_index(tiles)[0]).cache()
    smems = find_smems(matches)
    seeds = reseed_smems(matches, smems)
    rows = seeds.collect()
    both = genome + "-" + genome.translate(COMPLEMENT)[::-1]
    count = lambda text: sum(both.startswith(text, i) for i in range(len(both)))
    assert all(r.occ == count(reads[r.rec_no][r.qb:r.qe]) > 0 for r in rows)
    inner = [(r.qb, r.qe, r.occ) for r in rows if r.rec_no == 0 and r.source == "inner"]
    assert inner == [(21, 100, 2)]  # what follows the differing base occurs twice
    steps = sorted((r.qb, r.qe) for r in rows if r.rec_no == 2 and r.source == "step")
    assert steps == [(i, i + 20) for i in range(0, 100, 20)]
    assert all(r.occ <= 19 for r in rows if r.source == "step")
    for r in seed_loci(seeds, matches).collect():
        text = genome[r.rb:r.rb + r.qe - r.qb]
        assert (text.translate(COMPLEMENT)[::-1] if r.is_rev else text) == reads[r.rec_no][r.qb:r.qe]
    contigs = spark.createDataFrame([(0, "c", len(genome))], "rid int, name string, len long")
    mapq = {r.rec_no: r.mapq for r in align_hits(frame, tiles, contigs=contigs)[1].filter("role = 'main'").collect()}
    assert mapq[0] < 30 and mapq[2] == 60
