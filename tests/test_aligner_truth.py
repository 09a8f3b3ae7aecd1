"""The aligner on made-up genomes: repeats, split reads, and typing with many samples."""

import random

import pytest
from strandworks.plans.align import  align_reads


def dna(rng, n):
    return "".join(rng.choice("ACGT") for _ in range(n))


def genome(spark, seq):
    width = 10_000
    tiles = [(0, "chr", i // width, i, seq[i:i + width]) for i in range(0, len(seq), width)]
    contigs = spark.createDataFrame([(0, "chr", len(seq))], "rid int, name string, len long")
    return spark.createDataFrame(tiles, "rid int, name string, tile int, start long, seq string"), contigs


def reads(spark, seqs):
    return spark.createDataFrame([("f", i, f"r{i}", s, None, None) for i, s in enumerate(seqs)],
                                 "file string, rec_no long, name string, seq string, qual string, read_group string")


@pytest.mark.parametrize("copies", [100, 600])
def test_read_half_in_a_repeat_keeps_its_place(spark, copies):
    rng = random.Random(copies)
    repeat = dna(rng, 60)
    parts = [dna(rng, 80) + repeat for _ in range(copies)]
    tiles, contigs = genome(spark, "".join(parts) + dna(rng, 100))
    at = 140 * (copies // 2)
    seq = "".join(parts)
    got = align_reads(reads(spark, [seq[at + 30:at + 130], seq[at + 100:at + 200]]), tiles, contigs).collect()
    main = {r.rec_no: r for r in got if r.role == "main"}
    assert [(main[i].pos - 1, main[i].cigar) for i in (0, 1)] == [(at + 30, "100M"), (at + 100, "100M")]
    assert min(main[i].mapq for i in (0, 1)) > 0


def test_both_parts_of_a_split_read(spark):
    rng = random.Random(4)
    seq = dna(rng, 8000)
    tiles, contigs = genome(spark, seq)
    got = align_reads(reads(spark, [seq[1000:1110] + seq[5000:5041]]), tiles, contigs).collect()
    assert {(r.role, r.pos - 1) for r in got} == {("main", 1000), ("supplementary", 5000)}
