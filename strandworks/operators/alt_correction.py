"""Mapping qualities that take ALT contigs into account.

A read from a region with an ALT contig hits both assemblies, which makes it look ambiguous. Here its
hits are lifted to the primary assembly, where hits on the same place form one group; only other
groups are rivals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.sam import REVERSE, SUPPLEMENTARY, UNMAPPED, cigar_count, cigar_sum, has_flag, lacks_flag, parse_tags, ref_length
from ..functions.seq import revcomp
from .alt import lift_spans

XA_ENTRY = r"^[^,]+,[+-][0-9]+,[0-9MIDNSHP=X]+,[0-9]+$"
MAX_MAPQ = 60
FIELDS = ["qname", "flag", "rname", "pos", "mapq", "cigar", "rnext", "pnext", "tlen", "seq", "qual", "tags"]


def _score(cigar: str, nm: str) -> Column:
    """One per matched base, less 5 per mismatch, 6 per gap and 1 per gap base."""
    gap_bases = cigar_sum(cigar, "ID")
    mismatches = F.greatest(F.col(nm) - gap_bases, F.lit(0))
    return cigar_sum(cigar, "M=X") - 5 * mismatches - 6 * cigar_count(cigar, "ID") - gap_bases


def read_hits(records: DataFrame) -> DataFrame:
    """(record_id, i, rname, pos, is_rev, cigar, nm, end, score): each row's own hit (i = 0) and those of its XA tag.

    Unmapped and hard-clipped rows have no hits here. XA entries of another form are skipped.
    """
    tags = parse_tags("tags")
    rows = records.filter(lacks_flag("flag", UNMAPPED) & (F.col("rname") != "*") & ~F.col("cigar").contains("H"))
    own = F.struct(F.col("rname").alias("rname"), F.col("pos").cast("long").alias("pos"), has_flag("flag", REVERSE).alias("is_rev"),
                   F.col("cigar").alias("cigar"), F.coalesce(tags.getItem("NM").try_cast("int"), F.lit(0)).alias("nm"))

    def entry(text: Column) -> Column:
        part = F.split(text, ",")
        return F.struct(part[0].alias("rname"), F.abs(part[1].cast("long")).alias("pos"), part[1].startswith("-").alias("is_rev"),
                        part[2].alias("cigar"), part[3].cast("int").alias("nm"))

    others = F.transform(F.filter(F.split(F.coalesce(tags.getItem("XA"), F.lit("")), ";"), lambda x: x.rlike(XA_ENTRY)), entry)
    return (rows.select("record_id", F.posexplode(F.concat(F.array(own), others)).alias("i", "h")).select("record_id", "i", "h.*")
            .withColumn("end", F.col("pos") - 1 + ref_length("cigar")).withColumn("score", _score("cigar", "nm")))


def group_hits(hits: DataFrame, alt_map: DataFrame) -> DataFrame:
    """Hits with their place on the primary assembly (place, start, stop), and the group of overlapping ones (group).

    A hit that can't be lifted stays where it is. `lifted` tells them apart; `lifted_rev` is the strand there.
    """
    moved = lift_spans(hits, alt_map).filter(F.col("lifted_start").isNotNull()).select(
        "record_id", "i", "primary_rname", "lifted_start", "lifted_end", (F.col("is_rev") != F.col("alt_rev")).alias("lifted_rev"))
    placed = (hits.join(moved, ["record_id", "i"], "left").withColumn("lifted", F.col("lifted_start").isNotNull())
              .withColumn("place", F.coalesce("primary_rname", "rname"))
              .withColumn("start", F.coalesce("lifted_start", F.col("pos") - 1)).withColumn("stop", F.coalesce("lifted_end", "end"))
              .drop("primary_rname", "lifted_start", "lifted_end"))
    # A row lists few hits, so these windows are small.
    along = Window.partitionBy("record_id").orderBy("place", "start", "i")
    reached = F.max("stop").over(Window.partitionBy("record_id", "place").orderBy("start", "i").rowsBetween(Window.unboundedPreceding, -1))
    opens = (reached.isNull() | (F.col("start") >= reached)).cast("int")
    return placed.withColumn("_opens", opens).withColumn("group", F.sum("_opens").over(along)).drop("_opens")


def regroup_alt_hits(records: DataFrame, alt_map: DataFrame) -> DataFrame:
    """All rows with corrected mapping qualities, and a supplementary row for each ALT hit at a row's own place.

    `records` are SAM rows with a unique record_id. Only rows with a hit on an ALT contig change, and
    only if several of their hits share the reported place: the quality is then 6 times the lead in
    score over the best other group, at most 60, or 0 if another group is better. A row on the primary
    assembly never gains quality by this, a row on an ALT contig never loses any. Adds old_mapq, the
    place on the primary assembly of rows on ALT contigs (lifted_*), and `added`.
    """
    names = F.broadcast(alt_map.select(F.col("alt_name").alias("rname"), F.lit(True).alias("is_alt")).distinct())
    hits = group_hits(read_hits(records), alt_map).join(names, "rname", "left")
    row = Window.partitionBy("record_id")
    hits = (hits.withColumn("any_alt", F.max(F.coalesce("is_alt", F.lit(False))).over(row)).filter("any_alt")
            .withColumn("own", F.max(F.when(F.col("i") == 0, F.col("group"))).over(row))
            .withColumn("own_rev", F.max(F.when(F.col("i") == 0, F.col("is_rev"))).over(row))
            .withColumn("here", F.col("group") == F.col("own")))
    judged = hits.groupBy("record_id").agg(
        F.count_if("here").alias("n_here"), F.max(F.when(F.col("here"), F.col("score"))).alias("best_here"),
        F.max(F.when(~F.col("here"), F.col("score"))).alias("best_elsewhere"),
        F.max(F.when(F.col("i") == 0, F.struct("lifted", "place", "start", "stop", "lifted_rev"))).alias("own"))
    lead = F.least(F.greatest(6 * (F.col("best_here") - F.col("best_elsewhere")), F.lit(0)), F.lit(MAX_MAPQ))
    quality = F.when(F.col("best_elsewhere").isNull(), MAX_MAPQ).otherwise(lead).cast("int")
    on_alt = F.col("own.lifted")
    fixed = (records.select("record_id", *FIELDS).join(judged, "record_id", "left").withColumn("old_mapq", F.col("mapq"))
             .withColumn("mapq", F.when(F.col("n_here") > 1, F.when(on_alt, F.greatest("mapq", quality)).otherwise(F.least("mapq", quality)))
                         .otherwise(F.col("mapq")))
             .select("record_id", *FIELDS, "old_mapq", F.col("n_here").isNotNull().alias("has_alt"),
                     F.when(on_alt, F.col("own.place")).alias("lifted_rname"), F.when(on_alt, F.col("own.start")).alias("lifted_start"),
                     F.when(on_alt, F.col("own.stop")).alias("lifted_end"), F.when(on_alt, F.col("own.lifted_rev")).alias("lifted_rev"),
                     F.lit(False).alias("added")))
    extra = hits.filter(F.col("here") & (F.col("i") > 0) & F.col("lifted")).select(
        "record_id", F.struct("rname", "pos", "cigar", "nm", "place", "start", "stop", "lifted_rev",
                              (F.col("is_rev") != F.col("own_rev")).alias("flip")).alias("h"))
    flip, group = F.col("h.flip"), parse_tags("tags").getItem("RG")
    flag = F.when(flip, F.col("flag").bitwiseXOR(F.lit(REVERSE))).otherwise(F.col("flag")).bitwiseOR(F.lit(SUPPLEMENTARY))
    added = fixed.join(extra, "record_id").select(
        "record_id", "qname", flag.cast("int").alias("flag"), F.col("h.rname").alias("rname"), F.col("h.pos").alias("pos"), "mapq",
        F.col("h.cigar").alias("cigar"),
        F.when((F.col("rnext") == "=") & (F.col("h.rname") != F.col("rname")), F.col("rname")).otherwise(F.col("rnext")).alias("rnext"),
        "pnext", "tlen", F.when(flip, revcomp("seq")).otherwise(F.col("seq")).alias("seq"),
        F.when(flip, F.reverse("qual")).otherwise(F.col("qual")).alias("qual"),
        F.concat_ws("\t", F.concat(F.lit("NM:i:"), F.col("h.nm")), F.concat(F.lit("RG:Z:"), group)).alias("tags"),
        F.lit(None).cast("int").alias("old_mapq"), "has_alt", F.col("h.place").alias("lifted_rname"), F.col("h.start").alias("lifted_start"),
        F.col("h.stop").alias("lifted_end"), F.col("h.lifted_rev").alias("lifted_rev"), F.lit(True).alias("added"))
    return fixed.unionByName(added)


def correct_alt_alignments(records: DataFrame, alt_map: DataFrame) -> DataFrame:
    """SAM rows of an ALT-aware run after correction: those of `regroup_alt_hits`, with the rows before an ALT hit set right.

    A read's row on the primary assembly comes before its rows on ALT contigs. If it lies where a later
    row lifts to, on the same strand, it gets the lower of its first quality and that row's. If it lies
    elsewhere and scored lower than the ALT hit (a `pa` tag below 1), it gets 0.
    """
    rows = regroup_alt_hits(records, alt_map)
    end = lambda flag: F.col(flag).bitwiseAND(F.lit(192))
    later = rows.filter(F.col("has_alt") & ~F.col("added")).select(
        "qname", end("flag").alias("_end"), F.col("record_id").alias("_id"), F.col("mapq").alias("_mapq"),
        F.col("lifted_rname").alias("_place"), F.col("lifted_start").alias("_start"), F.col("lifted_end").alias("_stop"),
        F.col("lifted_rev").alias("_rev"))
    mapped = rows.filter(~F.col("added") & lacks_flag("flag", UNMAPPED)).withColumn("_end", end("flag"))
    same = F.coalesce((F.col("_place") == F.col("rname")) & (F.col("_rev") == has_flag("flag", REVERSE)) & (F.col("pos") - 1 < F.col("_stop"))
                      & (F.col("_start") < F.col("pos") - 1 + ref_length("cigar")), F.lit(False))
    weaker = F.coalesce(parse_tags("tags").getItem("pa").try_cast("double"), F.lit(10.0)) < 1
    change = (mapped.join(later, ["qname", "_end"]).filter(F.col("_id") > F.col("record_id"))
              .groupBy("record_id").agg(F.min(F.when(same, F.least("old_mapq", "_mapq"))).alias("_shared"),
                                        F.max(~same & weaker).alias("_beaten")))
    mapq = (F.when(F.col("added") | F.col("_beaten").isNull(), F.col("mapq")).when(F.col("_shared").isNotNull(), F.col("_shared"))
            .when(F.col("_beaten"), 0).otherwise(F.col("mapq")))
    return rows.join(change, "record_id", "left").withColumn("mapq", mapq.cast("int")).drop("_shared", "_beaten", "has_alt")
