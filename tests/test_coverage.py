"""Depth, differing bases and numeric qualities, compared with plain loops over made-up rows."""

import random
import re
from collections import Counter, defaultdict

from strandworks.operators.coverage import genome_depth, variant_sites
from strandworks.sources.qualities import attach_qualities
from strandworks.sources.sam import load_sam_records

SAM = ("qname string, flag int, rname string, pos long, mapq int, cigar string, rnext string, pnext long, "
       "tlen long, seq string, qual string, tags string, file string")


def made_up_rows():
    rng = random.Random(5)
    genomes = {"c1": "".join(rng.choice("ACGTN") for _ in range(900)), "c2": "".join(rng.choice("ACGT") for _ in range(250))}
    rows = []
    for i in range(300):
        name = rng.choice(["c1", "c1", "c2"])
        cigar = rng.choice(["30M", "5S20M", "10M3D10M2I4M", "8=1X9M4N6M3H", "12M2P7M", "*", "30", "7M5Q"])
        n = sum(int(x) for x in re.findall(r"(\d+)[MIS=X]", cigar)) + (i % 50 == 0)
        pos = rng.randint(1, len(genomes[name]))
        seq = "".join(rng.choice("ACGTNacgt") for _ in range(n)) or "*"
        if rng.random() < 0.7:
            seq = genomes[name][pos - 1:pos - 1 + n].ljust(n, "A") or "*"
        flag = rng.choice([0, 0, 16, 2048, 4, 256, 512, 1024])
        rows.append((f"r{i}", flag, name, pos, 60, cigar, "*", 0, 0, seq, "*", "NM:i:0", "a.sam"))
    return genomes, rows + rows[:40]


def placed_bases(rows):
    """(contig, 0-based position, base, whether the sequence fits) of every counted row."""
    for row in set(rows):
        flag, name, pos, cigar, seq = row[1], row[2], row[3], row[5], row[9]
        if flag & (4 | 256 | 512 | 1024) or not re.fullmatch(r"(\d+[MIDNSHP=X])+", cigar):
            continue
        ops = [(int(n), op) for n, op in re.findall(r"(\d+)(\D)", cigar)]
        fits = sum(n for n, op in ops if op in "MIS=X") == len(seq)
        at, read = pos - 1, 0
        for n, op in ops:
            for i in range(n if op in "M=X" else 0):
                yield name, at + i, seq[read + i].upper() if fits else None, fits
            at += n if op in "MDN=X" else 0
            read += n if op in "MIS=X" else 0


def test_depth_equals_a_count_of_every_position(spark):
    _, rows = made_up_rows()
    want = Counter((name, at) for name, at, _, _ in placed_bases(rows))
    stretches = genome_depth(load_sam_records(spark.createDataFrame(rows, SAM))).collect()
    got = {(s.rname, at): s.depth for s in stretches for at in range(s.start, s.end)}
    assert got == want
    assert sum(s.end - s.start for s in stretches) == len(want)
    ends = {(s.rname, s.end): s.depth for s in stretches}
    assert all(ends.get((s.rname, s.start)) != s.depth for s in stretches)


def test_depth_goes_on_from_bin_to_bin(spark):
    rows = [("a", 0, "c", 65_530, 60, "20M", "*", 0, 0, "*", "*", "", "f"), ("b", 0, "c", 200_001, 60, "5M", "*", 0, 0, "*", "*", "", "f")]
    got = sorted(map(tuple, genome_depth(load_sam_records(spark.createDataFrame(rows, SAM))).collect()))
    assert got == [("c", 65_529, 65_549, 1), ("c", 200_000, 200_005, 1)]


def test_variant_sites_equal_a_pileup(spark):
    genomes, rows = made_up_rows()
    seen = defaultdict(Counter)
    for name, at, base, fits in placed_bases(rows):
        if fits and base in "ACGT" and at < len(genomes[name]):
            seen[name, at][base] += 1
    want = {(name, at + 1, genomes[name][at], *(n[b] for b in "ACGT")) for (name, at), n in seen.items()
            if genomes[name][at] != "N" and set(n) - {genomes[name][at]}}
    tiles = spark.createDataFrame([(n, s, g[s:s + 400]) for n, g in genomes.items() for s in range(0, len(g), 400)],
                                  "name string, start long, seq string")
    got = variant_sites(load_sam_records(spark.createDataFrame(rows, SAM)), tiles).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_qualities_join_their_reads(spark):
    lines = "batch string, line_no long, text string"
    reads = [">r1 first read", "ACG", "T\r", ">r2", "AC", ">r3", "GG", ">r4", "TTT"]
    numbers = [">r1", " 40  2 ", "", "0 1", ">r2", "7", ">other", "3 3"]
    tables = [spark.createDataFrame([("b", i, t) for i, t in enumerate(x)], lines) for x in (reads, numbers)]
    got = [tuple(r)[2:] for r in attach_qualities(*tables).orderBy("rec_no").collect()]
    assert got == [("r1", "first read", "ACGT", "I#!\"", "ok"), ("r2", None, "AC", None, "other_length"),
                   ("r3", None, "GG", None, "other_name"), ("r4", None, "TTT", None, "no_qualities")]
