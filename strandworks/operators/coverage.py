"""What aligned reads say about each genome position: depth, and bases that differ from the genome."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.sam import DUPLICATE, QC_FAIL, SECONDARY, UNMAPPED, cigar_sum, lacks_flag

CIGAR = r"^([0-9]+[MIDNSHP=X])+$"
# Positions per bin of the ordered scan over a contig.
DEPTH_BIN = 65_536
# Genome bases per row when the genome joins the counts of read bases.
STRETCH = 100


def aligned_blocks(cigar: Column) -> Column:
    """Gapless blocks of an alignment: an array of (r, q, n).

    r and q are the 0-based offsets of the block from the alignment's start on the contig and in the
    read, n is its length.
    """
    start = F.struct(F.lit(0).cast("long").alias("r"), F.lit(0).cast("long").alias("q"),
                     F.array().cast("array<struct<r:long,q:long,n:long>>").alias("blocks"))

    def step(acc: Column, part: Column) -> Column:
        n, op = F.regexp_extract(part, "^[0-9]+", 0).cast("long"), F.substring(part, -1, 1)
        matched = op.isin("M", "=", "X")
        block = F.struct(acc["r"].alias("r"), acc["q"].alias("q"), n.alias("n"))
        return F.struct(
            (acc["r"] + F.when(matched | op.isin("D", "N"), n).otherwise(0)).alias("r"),
            (acc["q"] + F.when(matched | op.isin("I", "S"), n).otherwise(0)).alias("q"),
            F.when(matched & (n > 0), F.concat(acc["blocks"], F.array(block))).otherwise(acc["blocks"]).alias("blocks"))

    return F.aggregate(F.regexp_extract_all(cigar, F.lit(r"([0-9]+[MIDNSHP=X])"), 1), start, step, lambda acc: acc["blocks"])


def counted_rows(records: DataFrame, *columns: str) -> DataFrame:
    """The given columns of rows that count as evidence.

    Verbatim repeats count once. Unplaced, secondary, failed and duplicate rows don't count, nor do
    rows whose CIGAR can't be parsed. Only a hash of the whole row is shuffled with the columns.
    """
    flags = lacks_flag("flag", UNMAPPED | SECONDARY | QC_FAIL | DUPLICATE)
    used = records.filter(flags & F.col("rname").isNotNull() & F.col("pos").isNotNull() & F.col("cigar").rlike(CIGAR))
    return used.select(*columns, F.md5(F.to_json(F.struct(*records.columns))).alias("_row")).distinct().drop("_row")


def genome_depth(records: DataFrame) -> DataFrame:
    """Stretches [start, end) of equal read depth, 0-based; uncovered stretches have no row.

    Every covered block adds one at its start and takes one away at its end. These changes are summed
    by position before they are shuffled, so deep positions are cheap; the running sum over a contig
    goes by bins, so that a long contig is many tasks.
    """
    rows = counted_rows(records, "rname", "pos", "cigar")
    blocks = rows.select("rname", (F.col("pos") - 1).alias("s"), F.explode(aligned_blocks(F.col("cigar"))).alias("b"))
    first = F.col("s") + F.col("b.r")
    changes = (blocks.select("rname", F.explode(F.array(
        F.struct(first.alias("p"), F.lit(1).alias("d")),
        F.struct((first + F.col("b.n")).alias("p"), F.lit(-1).alias("d")))).alias("c"))
        .groupBy("rname", F.col("c.p").alias("start")).agg(F.sum("c.d").alias("d"))
        .filter("d != 0").withColumn("bin", F.floor(F.col("start") / DEPTH_BIN)))
    by_bin = Window.partitionBy("rname").orderBy("bin")
    bins = changes.groupBy("rname", "bin").agg(F.sum("d").alias("d"), F.min("start").alias("first"))
    bins = bins.select("rname", "bin", F.lead("first").over(by_bin).alias("next"),
                       (F.sum("d").over(by_bin) - F.col("d")).alias("before"))
    inside = Window.partitionBy("rname", "bin").orderBy("start")
    return (changes.join(bins, ["rname", "bin"])
            .select("rname", "start", F.coalesce(F.lead("start").over(inside), "next").alias("end"),
                    (F.col("before") + F.sum("d").over(inside)).alias("depth"))
            .filter("depth > 0"))


def variant_sites(records: DataFrame, tiles: DataFrame) -> DataFrame:
    """Genome positions where a read base differs from the genome, with the number of reads for each base.

    `tiles` are genome tiles (name, start, seq). Read bases are counted by position before the shuffle,
    and only these counts, at most one row per genome position, meet the genome.
    """
    rows = counted_rows(records.filter(F.col("seq").isNotNull()), "rname", "pos", "cigar", "seq")
    rows = rows.filter(cigar_sum("cigar", "MIS=X") == F.length("seq"))
    # A block takes its own bases along, so that a long read isn't copied for each of its blocks.
    pieces = F.transform(aligned_blocks(F.col("cigar")), lambda b: F.struct(
        b["r"].alias("r"), F.upper(F.substring(F.col("seq"), (b["q"] + 1).cast("int"), b["n"].cast("int"))).alias("text")))
    blocks = rows.select("rname", "pos", F.explode(pieces).alias("b"))
    bases = blocks.select("rname", (F.col("pos") + F.col("b.r")).alias("first"),
                          F.posexplode(F.split("b.text", "")).alias("i", "base")).filter(F.col("base").isin(*"ACGT"))
    counts = bases.groupBy("rname", (F.col("first") + F.col("i")).alias("pos")).agg(
        *[F.count_if(F.col("base") == b).alias(f"n_{b.lower()}") for b in "ACGT"])
    genome = tiles.select(
        F.col("name").alias("rname"), "start", "seq",
        F.explode(F.sequence(F.lit(0), F.length("seq") - 1, F.lit(STRETCH))).alias("o")).select(
        "rname", ((F.col("start") + F.col("o")) / STRETCH).cast("long").alias("stretch"),
        F.upper(F.substring(F.col("seq"), F.col("o") + 1, F.lit(STRETCH))).alias("text"))
    at = F.col("pos") - 1
    found = (counts.withColumn("stretch", F.floor(at / STRETCH)).join(genome, ["rname", "stretch"])
             .withColumn("ref", F.substring(F.col("text"), (at % STRETCH + 1).cast("int"), F.lit(1))))
    same = F.element_at(F.create_map(*[x for b in "ACGT" for x in (F.lit(b), F.col(f"n_{b.lower()}"))]), F.col("ref"))
    return (found.filter(F.col("ref").isin(*"ACGT"))
            .filter(F.col("n_a") + F.col("n_c") + F.col("n_g") + F.col("n_t") > same)
            .select("rname", "pos", "ref", "n_a", "n_c", "n_g", "n_t"))
