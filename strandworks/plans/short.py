"""End-to-end alignment of short reads within an edit budget.

    reads --all places within the budget--> hits --fewest edits, rivals counted--> best hit and MAPQ
    mates' hits --band join on (pair, contig, distance)--> best pair, which may move a mate or raise its MAPQ

The budget of a read is the least k with P(Poisson(0.02 len) > k) < 0.04. Per read, the number of loci
with the fewest edits (x0) and of worse loci within the budget (x1) give the mapping quality: 0 for ties,
25 at the budget limit, 37 with no worse locus, else 23 - rnd(4.343 ln min(x1, 255)).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.seq import revcomp, rnd
from ..operators.edit_search import BIN, bounded_search, search_bins
from ..operators.pairing import _named, insert_size_stats_from
from ..operators.reads import MIN_SEED, budget_table
from ..session import cut_lineage

READ, UNIT = ["file", "rec_no"], ["unit_file", "unit_rec"]
#: Largest outer distance of mates whose read group has too few pairs to tell.
MAX_INSERT = 500


def bounded_hits(reads: DataFrame, tiles: DataFrame, contigs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(reads, hits), both checkpointed: all places of each read within its budget. Reads under MIN_SEED bases have none."""
    reads = cut_lineage(reads.select(*READ, "name", "seq", "qual", "read_group"))
    budget = F.broadcast(cut_lineage(budget_table(reads)))
    long_enough = reads.filter(F.length("seq") >= MIN_SEED).withColumn("n", F.length("seq")).join(budget, "n").drop("n")
    return reads, cut_lineage(bounded_search(long_enough, tiles, contigs))


def best_edit_hit(hits: DataFrame) -> DataFrame:
    """Best hit per read (fewest edits, then score, then position) with x0 and x1 counts."""
    order = F.struct("nm", (-F.col("score")).alias("s"), "rid", "rb", "is_rev")
    b = (hits.groupBy(*READ, "nm").agg(F.count(F.lit(1)).alias("loci"), F.min_by(F.struct("rid", "rb", "re", "is_rev", "cigar", "nm", "md", "score", "d"), order).alias("b"))
         .groupBy(*READ).agg(F.min_by("b", "nm").alias("b"), F.min_by("loci", "nm").alias("x0"), F.sum("loci").alias("loci"))
         .select(*READ, "b.*", "x0", (F.col("loci") - F.col("x0")).alias("x1")))
    mapq = (F.when(F.col("x0") > 1, 0).when(F.col("nm") == F.col("d"), 25).when(F.col("x1") == 0, 37)
            .otherwise(F.greatest(F.lit(0), 23 - rnd(4.343 * F.log(F.least(F.col("x1"), F.lit(255)))))))
    return b.withColumn("mapq", mapq.cast("int"))


def _sam_rows(reads: DataFrame, best: DataFrame, contigs: DataFrame) -> DataFrame:
    names = F.broadcast(contigs.select(F.col("rid").cast("int").alias("rid"), F.col("name").alias("rname")))
    r = reads.join(best, READ, "left").join(names, "rid", "left")
    placed = F.col("rb").isNotNull()
    number = lambda tag, c: F.when(placed, F.concat(F.lit(f"{tag}:i:"), F.col(c).cast("string")))
    kind = F.when(F.col("x0") == 0, "M").when(F.col("x0") > 1, "R").otherwise("U")
    tags = F.concat_ws("\t", F.when(placed, F.concat(F.lit("XT:A:"), kind)), number("NM", "nm"), number("X0", "x0"), number("X1", "x1"),
                       F.when(placed, F.concat(F.lit("MD:Z:"), F.col("md"))),
                       F.when(F.col("read_group").isNotNull(), F.concat(F.lit("RG:Z:"), F.col("read_group"))))
    qual = F.coalesce("qual", F.lit("*"))
    return r.select(
        *READ, F.col("name").alias("qname"),
        F.when(~placed, 4).when(F.col("is_rev"), 16).otherwise(0).cast("int").alias("flag"),
        F.coalesce("rname", F.lit("*")).alias("rname"), F.coalesce(F.col("rb") + 1, F.lit(0)).cast("long").alias("pos"),
        F.coalesce("mapq", F.lit(0)).cast("int").alias("mapq"), F.coalesce("cigar", F.lit("*")).alias("cigar"),
        F.lit("*").alias("rnext"), F.lit(0).cast("long").alias("pnext"), F.lit(0).cast("long").alias("tlen"),
        F.when(F.col("is_rev"), revcomp("seq")).otherwise(F.col("seq")).alias("seq"),
        F.when(F.col("is_rev"), F.reverse(qual)).otherwise(qual).alias("qual"), tags.alias("tags"),
        F.coalesce("is_rev", F.lit(False)).alias("is_rev"), F.when(placed, "main").otherwise("unmapped").alias("role"))


def align_short(reads: DataFrame, tiles: DataFrame, contigs: DataFrame) -> DataFrame:
    """SAM rows of short single reads aligned end to end, with XT, X0, X1, NM and MD tags."""
    reads, hits = bounded_hits(reads, tiles, contigs)
    return _sam_rows(reads, best_edit_hit(hits), contigs).drop("is_rev", "role")


def span_stats(best: DataFrame, units: DataFrame, reads: DataFrame) -> DataFrame:
    """(group, avg, std, high) of the outer distance of mates that face each other and are both placed
    with a mapping quality of 20 or more; only groups with enough pairs. group is never null."""
    h = best.filter("mapq >= 20").join(units, READ).join(reads.select(*READ, "read_group"), READ)
    left = h.filter("not is_rev").select(*UNIT, "rid", "mate", "read_group", "rb")
    right = h.filter("is_rev").select(*UNIT, "rid", (3 - F.col("mate")).alias("mate"), "re")
    spans = left.join(right, [*UNIT, "rid", "mate"]).select("read_group", F.lit("FR").alias("orientation"), (F.col("re") - F.col("rb")).alias("dist"))
    return insert_size_stats_from(spans.filter("dist between 1 and 10000")).filter("not failed").select(_named("read_group").alias("group"), "avg", "std", "high")


def _with_stats(h: DataFrame, stats: DataFrame) -> DataFrame:
    """Add avg, std and high of each row's read group; avg is null where the group has no statistics."""
    return h.withColumn("group", _named("read_group")).join(F.broadcast(stats), "group", "left").withColumn("high", F.coalesce("high", F.lit(MAX_INSERT)))


def rescue_short_mates(reads: DataFrame, best: DataFrame, units: DataFrame, stats: DataFrame, tiles: DataFrame, contigs: DataFrame) -> DataFrame:
    """Places of mates without a hit, with up to twice their budget of edits, where their partner says they should be."""
    mates = units.join(reads.select(*READ, "seq", "read_group", F.length("seq").alias("n")), READ).filter(F.col("n") >= MIN_SEED)
    mates = mates.join(F.broadcast(budget_table(reads)), "n").withColumn("d", F.col("d") * 2)
    lost = _with_stats(mates.join(best.select(*READ), READ, "left_anti"), stats)
    anchors = best.filter("mapq >= 20").join(units, READ).select(*UNIT, (3 - F.col("mate")).alias("mate"), "rid", F.col("is_rev").alias("a_rev"), "rb", "re")
    lost = cut_lineage(lost.join(anchors, [*UNIT, "mate"]))
    first = F.when(F.col("a_rev"), F.col("re") - F.col("high")).otherwise(F.col("rb"))
    last = F.when(F.col("a_rev"), F.col("re") - F.col("n")).otherwise(F.col("rb") + F.col("high") - F.col("n"))
    bins = lost.filter(last >= first).select(*READ, "n", "d", "rid", (~F.col("a_rev")).alias("is_rev"), F.explode(F.sequence(F.floor(first / BIN), F.floor(last / BIN))).alias("bin"))
    return search_bins(lost.select(*READ, "seq"), bins, tiles, contigs)


def pair_edit_hits(hits: DataFrame, best: DataFrame, units: DataFrame, reads: DataFrame, stats: DataFrame) -> DataFrame:
    """The best hit of each mate in view of its partner: as `best_edit_hit`, with `proper`.

    All hits of two mates that face each other within the read group's largest distance are pairs. A pair
    costs 10 times its mates' penalties, plus how unusual its distance is. The mates of the cheapest pair are
    proper and move to its places. Its quality depends on the next cheapest pair; a mate that is ambiguous
    alone gets up to that quality, and two sure mates confirm each other.
    """
    h = hits.join(units, READ).join(reads.select(*READ, "read_group"), READ)
    h = _with_stats(h.withColumn("hit", F.struct("rid", "rb", "re", "is_rev", "cigar", "nm", "md", "score", "d")).withColumn("cost", F.col("n") - F.col("score")), stats)
    bins = F.floor(F.col("rb") / F.col("high"))
    left = h.filter("not is_rev").select(*UNIT, "rid", "mate", "high", "avg", "std", bins.alias("bin"), F.col("hit").alias("l"), F.col("cost").alias("l_cost"), F.col("n").alias("l_n"))
    ends = F.floor((F.col("re") - 1) / F.col("high"))
    right = h.filter("is_rev").select(*UNIT, "rid", (3 - F.col("mate")).alias("mate"), F.explode(F.array(ends - 1, ends)).alias("bin"),
                                      F.col("hit").alias("r"), F.col("cost").alias("r_cost"), F.col("n").alias("r_n"))
    span = F.col("r.re") - F.col("l.rb")
    pairs = left.join(right, [*UNIT, "rid", "mate", "bin"]).filter((F.col("r.rb") >= F.col("l.rb")) & (span >= F.greatest("l_n", "r_n") - F.col("l.d")) & (span <= F.col("high")))
    z = F.abs(span - F.col("avg")) / F.greatest("std", F.lit(1.0)) / math.sqrt(2)
    from .pairs import erfc
    unusual = F.coalesce(F.floor(-4.343 * F.log(F.greatest(0.5 * erfc(z), F.lit(1e-300))) + 0.499), F.lit(0))
    pairs = pairs.select(*UNIT, (10 * (F.col("l_cost") + F.col("r_cost")) + unusual).alias("cost"), F.when(F.col("mate") == 1, F.struct("l", "r")).otherwise(F.struct(F.col("r").alias("l"), F.col("l").alias("r"))).alias("p"))
    # A few hundred different costs at most, whatever the number of places.
    costs = pairs.groupBy(*UNIT, "cost").agg(F.count(F.lit(1)).alias("n"), F.min("p").alias("p")).groupBy(*UNIT).agg(F.array_sort(F.collect_list(F.struct("cost", "n", "p"))).alias("c"), F.sum("n").alias("all"))
    lead = F.expr("get(c, 1).cost - c[0].cost")
    rivals = F.least(F.col("all") - F.expr("c[0].n"), F.lit(255))
    quality = (F.when(F.expr("c[0].n > 1"), 0).when(lead.isNull(), 29).when(lead > 30, 23)
               .otherwise(F.greatest(F.lit(0), F.floor(lead / 2) - rnd(4.343 * F.log(rivals)))))
    chosen = costs.select(*UNIT, quality.cast("int").alias("quality"), F.expr("c[0].p").alias("p"))
    alone = units.join(best, READ, "left")
    both = alone.join(alone.select(*UNIT, (3 - F.col("mate")).alias("mate"), F.col("mapq").alias("o_mapq"), F.struct("rid", "rb", "is_rev").alias("o_place")), [*UNIT, "mate"], "left")
    both = both.join(chosen, UNIT, "left").withColumn("own", F.when(F.col("mate") == 1, F.col("p.l")).otherwise(F.col("p.r"))).withColumn("other", F.when(F.col("mate") == 1, F.col("p.r")).otherwise(F.col("p.l")))
    same = lambda hit, place: F.coalesce(F.struct(f"{hit}.rid", f"{hit}.rb", f"{hit}.is_rev") == place, F.lit(False))
    stays, partner_stays = same("own", F.struct("rid", "rb", "is_rev")), same("other", F.col("o_place"))
    q, mine, theirs = F.col("quality"), F.coalesce("mapq", F.lit(0)), F.coalesce("o_mapq", F.lit(0))
    mapq = (F.when(F.col("p").isNull(), F.col("mapq"))
            .when(stays & partner_stays, F.when((mine > 0) & (theirs > 0), F.least(F.lit(60), mine + theirs)).when(mine == 0, F.least(q + 7, theirs)).otherwise(mine))
            .when(stays, mine).when(partner_stays, F.least(q, theirs)).otherwise(F.greatest(F.lit(0), q - 20)))
    fields = ["rid", "rb", "re", "is_rev", "cigar", "nm", "md", "score", "d"]
    return (both.select(*READ, *UNIT, "mate", *(F.coalesce(f"own.{c}", c).alias(c) for c in fields), F.coalesce("x0", F.lit(0)).alias("x0"), F.coalesce("x1", F.lit(0)).alias("x1"),
                        mapq.cast("int").alias("mapq"), F.col("p").isNotNull().alias("proper")).filter("rb is not null"))


def pair_short_hits(reads: DataFrame, units: DataFrame, tiles: DataFrame, contigs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(reads, best hits) of mate pairs: searched alone, rescued near their partners, then paired."""
    reads, hits = bounded_hits(reads, tiles, contigs)
    best = cut_lineage(best_edit_hit(hits))
    stats = cut_lineage(span_stats(best, units, reads))
    hits = hits.unionByName(rescue_short_mates(reads, best, units, stats, tiles, contigs))
    return reads, cut_lineage(pair_edit_hits(hits, best, units, reads, stats))


def align_short_pairs(reads: DataFrame, units: DataFrame, tiles: DataFrame, contigs: DataFrame) -> DataFrame:
    """SAM rows of mate pairs aligned end to end. XT is M for a mate placed only by its partner.

    Reads without an entry in units are aligned alone.
    """
    from .pairs import _mate_fields
    single = reads.join(units.select(*READ), READ, "left_anti")
    mates, best = pair_short_hits(reads.join(units.select(*READ), READ, "left_semi"), units, tiles, contigs)
    rows = _mate_fields(_sam_rows(mates, best.drop(*UNIT, "mate", "proper"), contigs), units, best.select(*UNIT, "proper").distinct()).drop("role")
    return rows.unionByName(align_short(single, tiles, contigs))
