"""Steps that read large tables deal them out no more often than they need to."""

import re

from strandworks.operators.pairing import paired_rows
from strandworks.operators.seeds import find_smems


def _shuffles(rows) -> int:
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(r"\bExchange hashpartitioning", plan))


def test_loci_are_gathered_while_they_are_counted(spark):
    rows = [("f", 1, 0, 30, 0, at, False) for at in (7, 3)] + [("f", 1, 10, 50, 0, at, True) for at in (5, 9, 1)] + [("f", 1, 12, 40, 0, 2, False)]
    matches = spark.createDataFrame(rows, "file string, rec_no long, qb int, qe int, rid int, rb long, is_rev boolean")
    found = find_smems(matches.repartition("file", "rec_no"), max_loci=2)
    assert _shuffles(found) == 1
    assert [(r.qb, r.qe, r.occ, [x.pos for x in r.loci]) for r in found.orderBy("qb").collect()] == [(0, 30, 2, [3, 7]), (10, 50, 3, [])]


def test_mates_are_brought_together_at_once(spark):
    row = lambda name, flag, pos: (name, flag, "chr1", pos, 60, "5M", None, None, 0, "ACGTA", "IIIII", {"RG": "a"}, 0, 5, "f")
    sam = spark.createDataFrame(
        [row("p", 65, 10), row("p", 129, 90), row("twice", 65, 1), row("twice", 65, 2), row("twice", 129, 3), row("alone", 65, 4)],
        "qname string, flag int, rname string, pos long, mapq int, cigar string, rnext string, pnext long, tlen int, seq string, qual string, "
        "tags map<string,string>, nm int, as_score int, file string")
    pairs = paired_rows(sam, drop_unmapped=True)
    assert _shuffles(pairs) == 2  # repeated rows, then names
    assert [(r.qname, r.pos1, r.pos2) for r in pairs.collect()] == [("p", 10, 90)]
