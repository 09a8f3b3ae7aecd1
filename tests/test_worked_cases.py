"""Worked cases of the read and alignment-table operators on rows built here (made-up reads)."""

from strandworks.operators import alignments as A
from strandworks.operators import pairing as P
from strandworks.operators import reads as R
from strandworks.operators.alt import lift_alt_hits
from strandworks.operators.genome import ambiguous_runs
from strandworks.sources.sam import load_sam_records

SAM = ("qname string, flag int, rname string, pos long, mapq int, cigar string, rnext string, pnext long, "
       "tlen long, seq string, qual string, tags string, file string")


def _sam(spark, rows):
    return load_sam_records(spark.createDataFrame(rows, SAM))


def test_edit_budget():
    assert [R.edit_budget(n) for n in (36, 38, 64, 100, 150)] == [2, 3, 4, 5, 6]


def test_barcode_lower_cases_low_quality(spark):
    q = "".join(chr(33 + v) for v in (30, 10, 30, 30)) + "I" * 20
    reads = spark.createDataFrame([("a.fq", 0, "ACGT" + "A" * 20, q)], "file string, rec_no long, seq string, qual string")
    pairs = spark.createDataFrame([], "run_id string, rec_no long")
    sheet = spark.createDataFrame([], "file string, run_id string, layout string, mate tinyint")
    row = R.extract_barcodes(reads, pairs, sheet, 4).first()
    assert row.barcode == "AcGT" and row.seq == "A" * 20


def test_quality_trimming(spark):
    q1 = chr(33 + 30) * 36 + chr(33 + 2) * 4
    q2 = chr(33 + 2) * 40
    reads = spark.createDataFrame([("a", 0, "A" * 40, q1), ("a", 1, "A" * 40, q2), ("a", 2, "A" * 30, q2[:30])],
                                  "file string, rec_no long, seq string, qual string")
    got = {r.rec_no: len(r.seq) for r in R.trim_quality_tails(reads, 20).collect()}
    assert got == {0: 36, 1: 35, 2: 30}


def test_interleaved_pairs(spark):
    names = ["a", "a", "a", "b", "c", "c"]
    reads = spark.createDataFrame([("i.fq", i, n) for i, n in enumerate(names)], "file string, rec_no long, name string")
    sheet = spark.createDataFrame([("i.fq", "interleaved")], "file string, layout string")
    got = [(r.status, r.mate) for r in R.classify_interleaved(reads, sheet).orderBy("rec_no").collect()]
    assert got == [("pair", 1), ("pair", 2), ("single", 0), ("single", 0), ("pair", 1), ("pair", 2)]


def test_adapter_clipping_brute_force(spark):
    adapter = "CTGTCTCTTATACACATCT"
    seqs = ["ACGTACGTAC" + adapter + "GGG", "ACGTACGTACGTACGT" + adapter[:7], "ACGTACGTACGTACGTAC" + adapter[:4],
            "NNNNN" + adapter, "ACGTAC" + adapter[:3] + "N" + adapter[4:]]
    reads = spark.createDataFrame([("a", i, s, "I" * len(s), adapter) for i, s in enumerate(seqs)],
                                  "file string, rec_no long, seq string, qual string, adapter string")
    got = {r.rec_no: r.clipped for r in R.trim_adapters(reads).collect()}
    for i, s in enumerate(seqs):
        cut = len(s)
        for k in range(len(s)):
            m = min(len(s) - k, len(adapter))
            if m >= 5 and s[k:k + m] == adapter[:m] and "N" not in s[k:k + m]:
                cut = k
                break
        assert got[i] == len(s) - cut


def test_mapping_quality_examples(spark):
    rows = [(f"r{i}", 0, "chr1", 100, 60, "100M", "*", 0, 0, "*", "*", tags, "f")
            for i, tags in enumerate(["AS:i:100", "AS:i:100\tXS:i:80", "AS:i:100\tXS:i:90"])]
    got = {r.qname: r.mapq for r in A.mapping_quality(_sam(spark, rows)).collect()}
    assert got == {"r0": 60, "r1": 51, "r2": 26}


def test_alignment_metrics_example(spark):
    rows = [("r", 0, "chr1", 11, 60, "50M2D50M", "*", 0, 0, "*", "*", "NM:i:2", "f")]
    m = A.alignment_metrics(_sam(spark, rows)).first()
    assert m.end - (m.pos - 1) == 102 and m.score == 92


def test_attach_mates_example(spark):
    rows = [("p", 65, "chr1", 100, 60, "100M", "*", 0, 0, "*", "*", "", "f"),
            ("p", 145, "chr1", 300, 60, "100M", "*", 0, 0, "*", "*", "", "f")]
    got = {r.mate: (r.flag, r.tlen) for r in A.attach_mates(_sam(spark, rows)).collect()}
    assert got == {1: (97, 300), 2: (145, -300)}


def test_insert_size_example(spark):
    dists = [280, 285, 290, 295, 298, 300, 302, 305, 310, 315, 320, 2000]
    d = spark.createDataFrame([("g", "FR", x) for x in dists], "read_group string, orientation string, dist long")
    s = P.insert_size_stats_from(d).first()
    assert (s.p25, s.p50, s.p75) == (295, 302, 315)
    assert abs(s.avg - 300) < 1e-9 and abs(s.std - 11.7086) < 1e-4
    assert (s.low, s.high) == (235, 375)


def test_lift_through_alt_cigar(spark):
    alt = spark.createDataFrame([("alt1", True, "chr1", 1000, 1035, False, "5S10M2I10M3D10M", 37, 0)],
                                "alt_name string, mapped boolean, rname string, start long, end long, "
                                "is_rev boolean, cigar string, alt_len long, nm int")
    rows = [(f"r{x}", 0, "alt1", x + 1, 60, "1M", "*", 0, 0, "*", "*", "", "f") for x in (2, 5, 15, 17, 27)]
    got = {r.qname: r.lifted_start for r in lift_alt_hits(_sam(spark, rows), alt).collect()}
    assert got == {"r2": None, "r5": 1000, "r15": 1010, "r17": 1010, "r27": 1023}


def test_ambiguous_runs_example(spark):
    tiles = spark.createDataFrame([(0, "c", 0, 0, "ACNNRNAC")], "rid int, name string, tile int, start long, seq string")
    got = sorted((r.start, r.len, r.base) for r in ambiguous_runs(tiles).collect())
    assert got == [(2, 2, "N"), (4, 1, "R"), (5, 1, "N")]


def test_ambiguous_runs_cross_tile_edges(spark):
    tiles = spark.createDataFrame([(0, "c", 0, 0, "ACGNN"), (0, "c", 1, 5, "NNNNN"), (0, "c", 2, 10, "NAC")],
                                  "rid int, name string, tile int, start long, seq string")
    got = [(r.start, r.len, r.base) for r in ambiguous_runs(tiles, tile_width=5).collect()]
    assert got == [(3, 8, "N")]
