"""ALT-aware mapping qualities on made-up alignments."""

import pytest

from strandworks.operators.alt_correction import correct_alt_alignments, regroup_alt_hits
from strandworks.sources.sam import load_alt_map

COLUMNS = ("record_id long, qname string, flag int, rname string, pos long, mapq int, cigar string, rnext string, pnext long, "
           "tlen long, seq string, qual string, tags string")


@pytest.fixture(scope="module")
def alt_map(spark):
    lines = ["alt1\t0\tchr1\t1001\t60\t500M\t*\t0\t0\t*\t*\tNM:i:0", "alt2\t16\tchr1\t1001\t60\t500M\t*\t0\t0\t*\t*\tNM:i:0"]
    return load_alt_map(spark.createDataFrame(list(enumerate(lines)), "line_id long, text string")).alt_map


def row(i, name, flag, rname, pos, mapq, tags, cigar="50M"):
    return i, name, flag, rname, pos, mapq, cigar, "=", 1400, 0, "A" * 20 + "C" * 30, "I" * 49 + "#", tags


def test_hits_on_one_place_are_no_rivals(spark, alt_map):
    rows = [row(1, "a", 0, "alt1", 101, 0, "NM:i:0\tRG:Z:g\tXA:Z:chr1,+1101,50M,1;alt2,-351,50M,2;"),
            row(2, "b", 0, "alt1", 101, 0, "NM:i:1\tXA:Z:chr1,+1101,50M,2;chr9,+7,50M,0;"),
            row(3, "c", 0, "chr1", 1101, 40, "NM:i:0\tXA:Z:alt1,+101,50M,1;chr9,+7,50M,1;"),
            row(4, "d", 0, "chr1", 1101, 33, "NM:i:0\tXA:Z:chr9,+7,50M,0;"), row(5, "e", 4, "*", 0, 0, "", "*")]
    got = regroup_alt_hits(spark.createDataFrame(rows, COLUMNS), alt_map).collect()
    assert {r.qname: (r.mapq, r.old_mapq) for r in got if not r.added} == {
        "a": (60, 0), "b": (0, 0), "c": (30, 40), "d": (33, 33), "e": (0, 0)}
    added = {(r.qname, r.rname): r for r in got if r.added}
    assert set(added) == {("a", "alt2"), ("c", "alt1")}
    new = added["a", "alt2"]
    assert (new.flag, new.pos, new.mapq, new.rnext, new.seq, new.qual[0], new.tags) == (
        2048 + 16, 351, 60, "alt1", "G" * 30 + "T" * 20, "#", "NM:i:2\tRG:Z:g")
    assert (new.lifted_rname, new.lifted_start, new.lifted_end, new.lifted_rev) == ("chr1", 1100, 1150, False)


def test_rows_before_an_alt_hit(spark, alt_map):
    rows = [row(1, "a", 0, "chr1", 1101, 50, "NM:i:1\tpa:f:0.9"), row(2, "a", 2048, "alt1", 101, 20, "NM:i:0"),
            row(3, "b", 0, "chr7", 1101, 50, "NM:i:1\tpa:f:0.9"), row(4, "b", 2048, "alt1", 101, 20, "NM:i:0"),
            row(5, "c", 0, "chr7", 1101, 50, "NM:i:1"), row(6, "c", 2048, "alt1", 101, 20, "NM:i:0")]
    got = correct_alt_alignments(spark.createDataFrame(rows, COLUMNS), alt_map).collect()
    assert {r.record_id: r.mapq for r in got} == {1: 20, 2: 20, 3: 0, 4: 20, 5: 50, 6: 20}
