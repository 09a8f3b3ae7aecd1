"""Insert-size statistics and pair-level checks over paired alignments.

The insert-size estimate is a global aggregate per read group: distances are
first counted per (read group, orientation, distance) with map-side partial
aggregation, so a read group holding a third of all pairs costs one small
row per distinct distance, not a hot shuffle partition. Exact quartiles then
come from a cumulative window over at most 10,000 distinct distances.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType

from ..functions.sam import FIRST, REVERSE, SECOND, UNMAPPED, cigar_sum, has_flag, lacks_flag, ref_length
from ..functions.seq import rnd, trunc
from .alignments import distinct_rows, is_primary_row

MAX_DIST = 10_000
SHORT_MAX_INSERT = 100_000


def paired_rows(records: DataFrame, drop_unmapped: bool) -> DataFrame:
    """qnames with exactly one flag-64 and one flag-128 primary row, mates side by side.

    Columns: qname and for i in 1, 2: flag_i, rname_i, pos_i, cigar_i, mapq_i,
    as_i, xs_i, rg_i.
    """
    r = distinct_rows(records).filter(is_primary_row())
    if drop_unmapped:
        r = r.filter(lacks_flag("flag", UNMAPPED))
    r = r.filter(has_flag("flag", FIRST) | has_flag("flag", SECOND)).filter("qname is not null")

    def side(i):
        return F.struct(
            F.col("flag").alias(f"flag{i}"), F.col("rname").alias(f"rname{i}"),
            F.col("pos").alias(f"pos{i}"), F.col("cigar").alias(f"cigar{i}"), F.col("mapq").alias(f"mapq{i}"),
            F.col("as_score").alias(f"as{i}"), F.col("tags").getItem("XS").try_cast("int").alias(f"xs{i}"),
            F.col("tags").getItem("RG").alias(f"rg{i}"))
    # One row of each kind is kept while they are counted, so a name with many rows holds no list.
    mates = r.groupBy("qname").agg(*(f for bit, i in ((FIRST, 1), (SECOND, 2)) for f in (
        F.count(F.when(has_flag("flag", bit), 1)).alias(f"n{i}"),
        F.first(F.when(has_flag("flag", bit), side(i)), ignorenulls=True).alias(f"m{i}"))))
    return mates.filter((F.col("n1") == 1) & (F.col("n2") == 1)).select("qname", "m1.*", "m2.*")


def with_orientation(p: DataFrame) -> DataFrame:
    """Adds five1, five2 (0-based 5' ends), dist and orientation (FF FR RF RR)."""
    for i in (1, 2):
        p = p.withColumn(f"rev{i}", has_flag(f"flag{i}", REVERSE))
        p = p.withColumn(f"five{i}", F.when(F.col(f"rev{i}"), F.col(f"pos{i}") - 1 + ref_length(f"cigar{i}") - 1)
                         .otherwise(F.col(f"pos{i}") - 1))
    r1, r2, f1, f2 = F.col("rev1"), F.col("rev2"), F.col("five1"), F.col("five2")
    fwd_five = F.when(r1, f2).otherwise(f1)
    rev_five = F.when(r1, f1).otherwise(f2)
    orient = (F.when(r1 != r2, F.when(fwd_five < rev_five, "FR").otherwise("RF"))
              .when(~r1, F.when(f2 > f1, "FF").otherwise("RR"))
              .otherwise(F.when(f2 < f1, "FF").otherwise("RR")))
    return p.withColumn("dist", F.abs(f1 - f2)).withColumn("orientation", orient)


def _sub_ok(i):
    sub = F.when(F.col(f"xs{i}") > 0, F.col(f"xs{i}")).otherwise(F.lit(19))
    return sub <= 0.8 * F.col(f"as{i}")


def insert_distances(records: DataFrame) -> DataFrame:
    """(read_group, orientation, dist) of unique, confidently placed pairs within 1..10,000."""
    p = paired_rows(records, drop_unmapped=True)
    p = p.filter((F.col("rname1") == F.col("rname2")) & _sub_ok(1) & _sub_ok(2))
    p = with_orientation(p)
    return (p.filter((F.col("dist") >= 1) & (F.col("dist") <= MAX_DIST))
            .select(F.col("rg1").alias("read_group"), "orientation", "dist"))


def _named(read_group: str):
    """A read group as a key that is never null, so that rows without one form a group of their own."""
    return F.coalesce(F.concat(F.lit("="), F.col(read_group)), F.lit(""))


def _unnamed(key: str):
    return F.when(F.col(key) != "", F.substring(key, 2, 1 << 30))


def _pick(idx_col: str):
    """Value at 0-based sorted index `idx_col` from cumulative counts."""
    return F.min(F.when(F.col("_cum") > F.col(idx_col), F.col("dist")))


def insert_size_stats_from(dists: DataFrame) -> DataFrame:
    """Quartiles, trimmed moments and proper-pair bounds per (read_group, orientation)."""
    g = ["read_group", "orientation"]
    dists = dists.withColumn("read_group", _named("read_group"))
    h = dists.groupBy(*g, "dist").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*g).orderBy("dist").rowsBetween(Window.unboundedPreceding, 0)
    h = h.withColumn("_cum", F.sum("_c").over(w)).withColumn("n", F.sum("_c").over(Window.partitionBy(*g)))
    for k, name in ((0.25, "i25"), (0.5, "i50"), (0.75, "i75")):
        h = h.withColumn(name, rnd(F.lit(k) * F.col("n")))
    q = h.groupBy(*g).agg(F.first("n").alias("n"), _pick("i25").alias("p25"), _pick("i50").alias("p50"),
                          _pick("i75").alias("p75"))
    iqr = F.col("p75") - F.col("p25")
    q = (q.withColumn("_lo", F.greatest(F.lit(1), rnd(F.col("p25") - 2 * iqr)))
         .withColumn("_hi", rnd(F.col("p75") + 2 * iqr)))
    inside = h.select(*g, "dist", "_c").join(q.select(*g, "_lo", "_hi"), g) \
        .filter((F.col("dist") >= F.col("_lo")) & (F.col("dist") <= F.col("_hi")))
    mean = inside.groupBy(*g).agg((F.sum(F.col("_c") * F.col("dist")) / F.sum("_c")).alias("avg"))
    var = (inside.join(mean, g).groupBy(*g)
           .agg(F.first("avg").alias("avg"),
                F.sqrt(F.sum(F.col("_c") * (F.col("dist") - F.col("avg")) ** 2) / F.sum("_c")).alias("std")))
    s = q.join(var, g, "left")
    s = (s.withColumn("low", F.greatest(F.lit(1), F.least(rnd(F.col("p25") - 3 * iqr),
                                                          rnd(F.col("avg") - 4 * F.col("std")))))
         .withColumn("high", F.greatest(rnd(F.col("p75") + 3 * iqr), rnd(F.col("avg") + 4 * F.col("std")))))
    top = F.max("n").over(Window.partitionBy("read_group"))
    s = s.withColumn("failed", (F.col("n") < 10) | (F.col("n") < 0.05 * top))
    keep = lambda c, t: F.when(~F.col("failed"), F.col(c)).cast(t).alias(c)
    return s.select(_unnamed("read_group").alias("read_group"), "orientation", F.col("n").cast("long"), keep("p25", "int"), keep("p50", "int"),
                    keep("p75", "int"), keep("avg", "double"), keep("std", "double"), keep("low", "int"),
                    keep("high", "int"), "failed")


def insert_size_stats(records: DataFrame) -> DataFrame:
    """Per read group and orientation: quartiles, trimmed mean and deviation, bounds, failure."""
    return insert_size_stats_from(insert_distances(records))


def discordant_pairs(records: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Mapped pairs on different contigs, in the wrong orientation, or too far apart.

    The statistics table has a row per read group and orientation, so it is
    broadcast.
    """
    stats = stats if stats is not None else insert_size_stats(records)
    p = paired_rows(records, drop_unmapped=False)
    p = p.filter(F.col("rname1").isNotNull() & lacks_flag("flag1", UNMAPPED)
                 & F.col("rname2").isNotNull() & lacks_flag("flag2", UNMAPPED))
    p = with_orientation(p).withColumnRenamed("rg1", "read_group")
    fr = stats.filter(F.col("orientation") == "FR").select(_named("read_group").alias("_rg"), "low", "high",
                                                            F.col("failed").alias("_failed"))
    p = p.withColumn("_rg", _named("read_group")).join(F.broadcast(fr), "_rg", "left")
    far = (F.col("_failed").isNull() | F.col("_failed") | (F.col("dist") < F.col("low"))
           | (F.col("dist") > F.col("high")))
    reason = (F.when(F.col("rname1") != F.col("rname2"), "other_contig")
              .when(F.col("orientation") != "FR", "orientation")
              .when(F.coalesce(far, F.lit(True)), "distance"))
    return p.select("qname", "read_group", reason.alias("reason")).filter(F.col("reason").isNotNull())


def approx_insert_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate FR insert-size deciles per read group (rank error about n/accuracy)."""
    d = insert_distances(records).filter(F.col("orientation") == "FR")
    probs = [i / 10 for i in range(1, 10)]
    a = d.groupBy("read_group").agg(F.percentile_approx("dist", probs, accuracy).alias("v"))
    return a.select("read_group", F.posexplode("v").alias("i", "value")).select(
        "read_group", (F.col("i") + 1).cast("int").alias("q"), F.col("value").cast("long"))


@pandas_udf(LongType())
def _max_insert(avg: pd.Series, std: pd.Series, genome_len: pd.Series) -> pd.Series:
    """First y in 1, 1.01, ... below 10 whose normal tail is under the prior."""
    out = []
    for a, s, g in zip(avg, std, genome_len):
        if a is None or s is None or g is None or pd.isna(a) or pd.isna(s) or pd.isna(g):
            out.append(None)
            continue
        y = 10.0
        for i in range(900):
            yi = 1.0 + 0.01 * i
            if 0.5 * math.erfc(yi / math.sqrt(2.0)) < 1e-5 * (yi * s + a) / g:
                y = yi
                break
        out.append(int(math.trunc(a + y * s + 0.499)))
    return pd.Series(out, dtype="Int64")


def insert_size_stats_short(records: DataFrame, genome_length: int) -> DataFrame:
    """Short-read insert estimate per read group with skewness, kurtosis and a maximum insert.

    Pairs need both MAPQ >= 20; x is the outer span of the pair. The maximum
    insert uses the normal tail (erfc) on the per-group summary, which has
    one row per read group.
    """
    p = paired_rows(records, drop_unmapped=True)
    p = p.filter((F.col("rname1") == F.col("rname2")) & (F.col("mapq1") >= 20) & (F.col("mapq2") >= 20))
    rl = lambda i: cigar_sum(f"cigar{i}", "MISH=X")
    p = p.withColumn("len1", rl(1)).withColumn("len2", rl(2))
    right_len = (F.when(F.col("pos1") > F.col("pos2"), F.col("len1"))
                 .when(F.col("pos2") > F.col("pos1"), F.col("len2"))
                 .otherwise(F.greatest("len1", "len2")))
    x = F.greatest("pos1", "pos2") + right_len - F.least("pos1", "pos2")
    d = (p.withColumn("x", x).filter(F.col("x") < SHORT_MAX_INSERT)
         .select(_named("rg1").alias("read_group"), "x", F.greatest("len1", "len2").alias("rlen")))
    g = ["read_group"]
    h = d.groupBy(*g, F.col("x").alias("dist")).agg(F.count(F.lit(1)).alias("_c"), F.max("rlen").alias("_rl"))
    w = Window.partitionBy(*g).orderBy("dist").rowsBetween(Window.unboundedPreceding, 0)
    h = (h.withColumn("_cum", F.sum("_c").over(w)).withColumn("n", F.sum("_c").over(Window.partitionBy(*g)))
         .withColumn("_longest", F.max("_rl").over(Window.partitionBy(*g))))
    for k, name in ((0.25, "i25"), (0.5, "i50"), (0.75, "i75")):
        h = h.withColumn(name, trunc(F.lit(k) * F.col("n") + 0.5))
    q = h.groupBy(*g).agg(F.first("n").alias("n"), F.first("_longest").alias("longest"),
                          _pick("i25").alias("p25"), _pick("i50").alias("p50"), _pick("i75").alias("p75"))
    iqr = F.col("p75") - F.col("p25")
    q = (q.withColumn("low", F.greatest(rnd(F.col("p25") - 2 * iqr), F.col("longest")))
         .withColumn("high", rnd(F.col("p75") + 2 * iqr)))
    inside = (h.select(*g, "dist", "_c").join(q.select(*g, "low", "high"), g)
              .filter((F.col("dist") >= F.col("low")) & (F.col("dist") <= F.col("high"))))
    mean = inside.groupBy(*g).agg((F.sum(F.col("_c") * F.col("dist")) / F.sum("_c")).alias("avg"))
    dev = F.col("dist") - F.col("avg")
    mom = (inside.join(mean, g).groupBy(*g).agg(
        F.first("avg").alias("avg"), F.sum("_c").alias("m"),
        F.sum(F.col("_c") * dev ** 2).alias("s2"), F.sum(F.col("_c") * dev ** 3).alias("s3"),
        F.sum(F.col("_c") * dev ** 4).alias("s4")))
    mom = mom.withColumn("std", F.sqrt(F.col("s2") / F.col("m")))
    nz = F.col("std") > 0
    mom = (mom.withColumn("skewness", F.when(nz, (F.col("s3") / F.col("m")) / F.col("std") ** 3))
           .withColumn("kurtosis", F.when(nz, (F.col("s4") / F.col("m")) / F.col("std") ** 4 - 3)))
    s = q.join(mom, g, "left")
    s = s.withColumn("failed", (F.col("n") < 20) | (F.col("low") > F.col("high")))
    s = s.withColumn("max_insert", _max_insert(F.col("avg"), F.col("std"),
                                               F.lit(float(genome_length))))
    keep = lambda c, t: F.when(~F.col("failed"), F.col(c)).cast(t).alias(c)
    return s.select(_unnamed("read_group").alias("read_group"), F.col("n").cast("long"), keep("p25", "int"), keep("p50", "int"),
                    keep("p75", "int"), keep("low", "int"), keep("high", "int"), keep("avg", "double"),
                    keep("std", "double"), keep("skewness", "double"), keep("kurtosis", "double"),
                    keep("max_insert", "long"), "failed")
