"""ALT-contig lifting and gene binning.

The ALT map has one row per ALT contig and its CIGAR blocks; it is part of
the reference (fixed size as read data grows), so its block table is
broadcast to the alignment rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.sam import REVERSE, has_flag, mate_of
from .alignments import alignment_metrics, is_primary_row

HLA_ALLELE = r"^(HLA-[^*]+)\*[0-9]"


def alt_blocks(alt_map: DataFrame) -> DataFrame:
    """One row per CIGAR operation of each mapped ALT contig.

    (alt_name, op, a0, a1, p0): the op covers ALT offsets [a0, a1) and starts
    at primary offset p0 (relative to the ALT's primary start).
    """
    ops = (alt_map.filter("mapped")
           .select("alt_name", "rname", "start", "is_rev", "alt_len",
                   F.posexplode(F.regexp_extract_all("cigar", F.lit(r"(\d+[MIDNSHP=X])"), 1)).alias("k", "o"))
           .withColumn("n", F.regexp_extract("o", r"^(\d+)", 1).cast("long"))
           .withColumn("op", F.substring("o", -1, 1))
           .withColumn("alen", F.when(F.col("op").isin("M", "I", "S", "=", "X"), F.col("n")).otherwise(0))
           .withColumn("plen", F.when(F.col("op").isin("M", "D", "N", "=", "X"), F.col("n")).otherwise(0)))
    w = Window.partitionBy("alt_name").orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    return (ops.withColumn("a0", F.coalesce(F.sum("alen").over(w), F.lit(0)))
            .withColumn("p0", F.coalesce(F.sum("plen").over(w), F.lit(0)))
            .withColumn("a1", F.col("a0") + F.col("alen"))
            .filter(F.col("alen") > 0)
            .select("alt_name", "rname", "start", "is_rev", "alt_len", "op", "a0", "a1", "p0"))


def _lift(rows: DataFrame, blocks: DataFrame, x_col: str, out: str) -> DataFrame:
    """Absolute primary position of ALT offset `x_col`, null inside clips."""
    b = blocks.select(F.col("alt_name").alias("rname"), F.col("a0").alias(f"_a0{out}"),
                      F.col("a1").alias(f"_a1{out}"), F.col("p0").alias(f"_p0{out}"), F.col("op").alias(f"_op{out}"),
                      F.col("start").alias(f"_st{out}"))
    j = rows.join(F.broadcast(b), (rows["rname"] == b["rname"]) & (F.col(x_col) >= F.col(f"_a0{out}"))
                  & (F.col(x_col) < F.col(f"_a1{out}")), "left").drop(b["rname"])
    op = F.col(f"_op{out}")
    off = (F.when(op.isin("M", "=", "X"), F.col(f"_p0{out}") + F.col(x_col) - F.col(f"_a0{out}"))
           .when(op == "I", F.col(f"_p0{out}")))
    return j.withColumn(out, F.col(f"_st{out}") + off).drop(
        f"_a0{out}", f"_a1{out}", f"_p0{out}", f"_op{out}", f"_st{out}")


def lift_spans(rows: DataFrame, alt_map: DataFrame) -> DataFrame:
    """Rows on mapped ALT contigs with their span on the primary assembly.

    `rows` has rname, pos (1-based) and end. Adds primary_rname, lifted_start, lifted_end (null if an
    end lies in a clip) and alt_rev. A reversed ALT flips offsets first (alt_len - 1 - x); M maps one
    to one, I maps to the primary position just after it, S does not lift.
    """
    alts = F.broadcast(alt_map.filter("mapped").select(
        F.col("alt_name").alias("rname"), F.col("rname").alias("primary_rname"),
        F.col("is_rev").alias("alt_rev"), F.col("alt_len").alias("_alt_len")))
    rows = rows.join(alts, "rname")
    flip = lambda x: F.when(F.col("alt_rev"), F.col("_alt_len") - 1 - x).otherwise(x)
    rows = rows.withColumn("_x1", flip(F.col("pos") - 1)).withColumn("_x2", flip(F.col("end") - 1))
    blocks = alt_blocks(alt_map)
    rows = _lift(_lift(rows, blocks, "_x1", "_l1"), blocks, "_x2", "_l2")
    ok = F.col("_l1").isNotNull() & F.col("_l2").isNotNull()
    return (rows.withColumn("lifted_start", F.when(ok, F.least("_l1", "_l2")).cast("long"))
            .withColumn("lifted_end", F.when(ok, F.greatest("_l1", "_l2") + 1).cast("long"))
            .drop("_alt_len", "_x1", "_x2", "_l1", "_l2"))


def lift_alt_hits(records: DataFrame, alt_map: DataFrame) -> DataFrame:
    """Project alignments on mapped ALT contigs onto the primary assembly."""
    return lift_spans(alignment_metrics(records).filter(~F.col("hard")), alt_map).select(
        "qname", "flag", "rname", "pos", "primary_rname", "lifted_start", "lifted_end",
        (has_flag("flag", REVERSE) != F.col("alt_rev")).alias("lifted_rev"))


def allele_intervals(alt_map: DataFrame) -> DataFrame:
    """(gene, rname, start, end): primary intervals of mapped HLA allele contigs."""
    return (alt_map.filter(F.col("mapped") & F.col("alt_name").rlike(HLA_ALLELE))
            .select(F.regexp_extract("alt_name", HLA_ALLELE, 1).alias("gene"), "rname", "start", "end"))


def bin_reads_by_gene(records: DataFrame, alt_map: DataFrame) -> DataFrame:
    """(gene, qname, mate) for primary reads whose own or lifted span touches a gene's alleles."""
    m = alignment_metrics(records).filter(is_primary_row())
    lifted = lift_alt_hits(records, alt_map).filter(is_primary_row())
    alt_names = F.broadcast(alt_map.filter("mapped").select(F.col("alt_name").alias("rname")).distinct())
    own = (m.join(alt_names, "rname", "left_anti")
           .select("qname", "flag", F.col("rname").alias("c"), (F.col("pos") - 1).alias("s"), F.col("end").alias("e")))
    lift = (lifted.filter(F.col("lifted_start").isNotNull())
            .select("qname", "flag", F.col("primary_rname").alias("c"), F.col("lifted_start").alias("s"),
                    F.col("lifted_end").alias("e")))
    spans = own.unionByName(lift)
    genes = F.broadcast(allele_intervals(alt_map).select("gene", F.col("rname").alias("c"),
                                                         F.col("start").alias("gs"), F.col("end").alias("ge")))
    hit = spans.join(genes, (spans["c"] == genes["c"]) & (F.least("e", "ge") > F.greatest("s", "gs")))
    return hit.select("gene", "qname", mate_of("flag").alias("mate")).distinct()
