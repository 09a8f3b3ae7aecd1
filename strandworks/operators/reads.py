"""Read-level jobs: normalising, filtering, trimming, pairing and sharding reads.

Reads are keyed by (file, rec_no). Per-read work is column expressions; the
only shuffles are the mate join on (run, rec_no) and the ordered scans,
which use the two-level helpers of `ordering` so that a large file is never
one task.
"""

from __future__ import annotations

import math
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import IntegerType

from ..functions.seq import fold_acgtn
from .ordering import dense_index, global_index, prefix_sum

MIN_SEED = 19
MIN_TRIM_LEN = 35

# Phred+64 to Phred+33: every printable character moves down by 31.
_PHRED64 = "".join(chr(c) for c in range(32, 127))
_PHRED33 = "".join(chr(c - 31) for c in range(32, 127))


def normalize_reads(records: DataFrame) -> DataFrame:
    """Strip a '/digit' name suffix, fold bases to ACGTN, convert Phred+64 to Phred+33.

    `records` carries quality_offset (see `with_run_sheet`). Lengths never change.
    """
    name = F.when((F.length("name") > 2) & F.col("name").rlike(r"/[0-9]$"),
                  F.expr("substring(name, 1, length(name) - 2)")).otherwise(F.col("name"))
    qual = F.when(F.col("quality_offset") == 64, F.translate("qual", _PHRED64, _PHRED33)).otherwise(F.col("qual"))
    return records.withColumn("name", name).withColumn("seq", fold_acgtn("seq")).withColumn("qual", qual)


@lru_cache(maxsize=None)
def edit_budget(length: int, err: float = 0.02, fnr: float = 0.04) -> int:
    """Least k >= 1 with P(Poisson(err * length) > k) < fnr."""
    lam = err * length
    if lam <= 0:
        return 1
    cdf = 0.0
    k = 0
    while True:
        cdf += math.exp(k * math.log(lam) - lam - math.lgamma(k + 1))
        if k >= 1 and 1.0 - cdf < fnr:
            return k
        k += 1


@pandas_udf(IntegerType())
def _budget(lengths: pd.Series) -> pd.Series:
    return lengths.map(lambda n: edit_budget(int(n))).astype("int32")


def budget_table(reads: DataFrame, length_col: str = "n") -> DataFrame:
    """(length, d): the edit budget for each distinct read length.

    One row per distinct length, so it is small and broadcast to the reads.
    """
    return (reads.select(F.length("seq").alias(length_col)).distinct()
            .withColumn("d", _budget(F.col(length_col))))


def filter_reads(records: DataFrame) -> DataFrame:
    """A rejection reason per read (or null) and whether it is kept.

    Reasons in order: quality_length, instrument_filter, too_short,
    too_many_n. Too-short and N-rich reads are kept; they come out unmapped.
    `records` is normalised and carries the FASTQ comment.
    """
    r = records.withColumn("n", F.length("seq"))
    r = r.join(F.broadcast(budget_table(records)), "n", "left")
    n_count = F.length("seq") - F.length(F.regexp_replace("seq", "N", ""))
    instrument = F.coalesce(F.col("comment").rlike(r"^[^:]*:Y"), F.lit(False))
    reason = (F.when(F.length(F.coalesce("qual", F.lit(""))) != F.col("n"), "quality_length")
              .when(instrument, "instrument_filter")
              .when(F.col("n") < MIN_SEED, "too_short")
              .when(n_count > F.col("d"), "too_many_n"))
    return r.select("file", "rec_no", reason.alias("reason"), n_count.cast("int").alias("n_count")).withColumn(
        "keep", F.col("reason").isNull() | F.col("reason").isin("too_short", "too_many_n")).select(
        "file", "rec_no", "reason", "keep", "n_count")


def reason_counts(filtered: DataFrame) -> DataFrame:
    """Reads per file and reason."""
    return filtered.groupBy("file", "reason").agg(F.count(F.lit(1)).alias("n"))


def _barcode_part(n: int):
    bc = F.substring("seq", 1, n)
    bq = F.substring("qual", 1, n)
    return F.array_join(F.zip_with(F.split(bc, ""), F.split(bq, ""),
                                   lambda b, q: F.when(F.ascii(q) - 33 < 13, F.lower(b)).otherwise(b)), "")


def extract_barcodes(records: DataFrame, pairs: DataFrame, run_sheet: DataFrame, n: int) -> DataFrame:
    """Move the first n bases into a barcode; mates of a pair share both barcodes joined.

    `pairs` is the output of `pair_mate_files`; its mates are found through the
    run sheet's paired files.
    """
    if not 1 <= n <= 63:
        raise ValueError(f"barcode length must be 1..63, got {n}")
    r = (records.filter(F.length("seq") > n)
         .withColumn("bc", _barcode_part(n))
         .withColumn("seq", F.expr(f"substring(seq, {n + 1})"))
         .withColumn("qual", F.expr(f"substring(qual, {n + 1})")))
    files = F.broadcast(run_sheet.filter(F.col("layout") == "paired").select("run_id", "file", "mate"))
    mates = pairs.select("run_id", "rec_no").join(files, "run_id")
    bcs = r.select("file", "rec_no", "bc").join(mates, ["file", "rec_no"])
    joined = (bcs.groupBy("run_id", "rec_no")
              .agg(F.max(F.when(F.col("mate") == 1, F.col("bc"))).alias("b1"),
                   F.max(F.when(F.col("mate") == 2, F.col("bc"))).alias("b2"))
              .filter(F.col("b1").isNotNull() & F.col("b2").isNotNull())
              .join(mates, ["run_id", "rec_no"])
              .select("file", "rec_no", F.concat("b1", "b2").alias("pair_bc")))
    return (r.join(joined, ["file", "rec_no"], "left")
            .select("file", "rec_no", "seq", "qual", F.coalesce("pair_bc", "bc").alias("barcode")))


def trim_quality_tails(records: DataFrame, q: int = 0) -> DataFrame:
    """Trim the poor 3' tail at threshold q, never below 35 bases.

    Walks from the last base towards base 35 summing q - quality, stops when
    the sum turns negative and cuts where it last reached a new maximum.
    """
    n = F.length("seq")
    if q <= 0:
        return records.select("file", "rec_no", "seq", "qual", F.lit(0).alias("clip_len"))
    idx = F.sequence(F.greatest(n - 1, F.lit(MIN_TRIM_LEN)), F.lit(MIN_TRIM_LEN), F.lit(-1))
    init = F.struct(F.lit(0).alias("s"), F.lit(0).alias("mx"), n.alias("keep"), F.lit(False).alias("stop"))

    def step(acc, l):
        s = acc["s"] + F.lit(q) - (F.ascii(F.substring("qual", l + 1, 1)) - 33)
        stop = acc["stop"] | (s < 0)
        better = ~stop & (s > acc["mx"])
        return F.struct(F.when(acc["stop"], acc["s"]).otherwise(s).alias("s"),
                        F.when(better, s).otherwise(acc["mx"]).alias("mx"),
                        F.when(better, l).otherwise(acc["keep"]).alias("keep"), stop.alias("stop"))

    trimmable = (n > MIN_TRIM_LEN) & F.col("qual").isNotNull()
    kept = F.when(trimmable, F.aggregate(F.when(trimmable, idx), init, step)["keep"]).otherwise(n)
    return (records.withColumn("_k", kept)
            .select("file", "rec_no", F.expr("substring(seq, 1, _k)").alias("seq"),
                    F.when(F.col("qual").isNotNull(), F.expr("substring(qual, 1, _k)")).alias("qual"),
                    (n - F.col("_k")).cast("int").alias("clip_len")))


def trimmed_share(trimmed: DataFrame) -> DataFrame:
    """Total bases trimmed over total bases (one global aggregate)."""
    return (trimmed.agg(F.sum("clip_len").alias("trimmed"),
                        F.sum(F.length("seq") + F.col("clip_len")).alias("bases"))
            .withColumn("share", F.col("trimmed") / F.col("bases")))


def trim_adapters(records: DataFrame) -> DataFrame:
    """Clip each read at the leftmost exact occurrence of its file's 3' adapter.

    The adapter may run off the read's end (at least 5 bases must match); N
    never matches. Reads are never dropped. `records` carries `adapter`.
    A whole occurrence is found with one `instr`; otherwise the longest
    read suffix equal to an adapter prefix (at most adapter-length checks).
    """
    a = F.upper(F.col("adapter"))
    s = F.upper(F.col("seq"))
    n = F.length("seq")
    la = F.length(a)
    whole = F.when(~a.contains("N") & (la >= 5), F.instr(s, a) - 1)
    top = F.least(la - 1, n)
    lens = F.sequence(F.greatest(top, F.lit(5)), F.lit(5), F.lit(-1))

    def suffix_hit(m):
        piece = F.substring(s, n - m + 1, m)
        return (m <= top) & (piece == F.substring(a, 1, m)) & ~piece.contains("N")

    partial = F.try_element_at(F.filter(lens, suffix_hit), F.lit(1))
    cut = (F.when(a.isNull(), n)
           .when(whole >= 0, whole)
           .when(partial.isNotNull(), n - partial)
           .otherwise(n))
    return (records.withColumn("_cut", cut)
            .select("file", "rec_no", F.expr("substring(seq, 1, _cut)").alias("seq"),
                    F.expr("substring(qual, 1, _cut)").alias("qual"),
                    (n - F.col("_cut")).cast("int").alias("clipped")))


def pair_mate_files(records: DataFrame, run_sheet: DataFrame):
    """Join the two files of each paired run record by record.

    Returns (pairs, quarantine, orphans): pairs whose names agree; matched
    records with different names; records with no partner at that rec_no.
    """
    sheet = F.broadcast(run_sheet.filter(F.col("layout") == "paired").select("file", "run_id", "mate"))
    r = records.select("file", "rec_no", "name", "seq", "qual").join(sheet, "file")
    m1 = r.filter(F.col("mate") == 1).select("run_id", "rec_no", F.col("file").alias("file1"),
                                             F.col("name").alias("name1"), F.col("seq").alias("seq1"),
                                             F.col("qual").alias("qual1"))
    m2 = r.filter(F.col("mate") == 2).select("run_id", "rec_no", F.col("file").alias("file2"),
                                             F.col("name").alias("name2"), F.col("seq").alias("seq2"),
                                             F.col("qual").alias("qual2"))
    j = m1.join(m2, ["run_id", "rec_no"], "full")
    both = F.col("file1").isNotNull() & F.col("file2").isNotNull()
    pairs = j.filter(both & (F.col("name1") == F.col("name2"))).select(
        "run_id", "rec_no", F.col("name1").alias("name"), "seq1", "qual1", "seq2", "qual2")
    quarantine = j.filter(both & (F.col("name1") != F.col("name2"))).select(
        "run_id", "rec_no", "file1", "name1", "file2", "name2")
    orphans = j.filter(~both).select("run_id", "rec_no", F.coalesce("file1", "file2").alias("file"),
                                     F.coalesce("name1", "name2").alias("name"))
    return pairs, quarantine, orphans


def classify_interleaved(records: DataFrame, run_sheet: DataFrame) -> DataFrame:
    """Pair adjacent records of equal name in non-paired files, left to right.

    Records get a dense index per file (two-level, so a large file is many
    tasks); neighbours are found by self-joins on index +/- 1 and each run of
    equal names gets its start by a two-level running maximum.
    """
    files = F.broadcast(run_sheet.filter(F.col("layout") != "paired").select("file"))
    r = dense_index(records.join(files, "file").select("file", "rec_no", "name"), ["file"], "rec_no", "i")
    prev = r.select("file", (F.col("i") + 1).alias("i"), F.col("name").alias("prev_name"))
    nxt = r.select("file", (F.col("i") - 1).alias("i"), F.col("name").alias("next_name"))
    r = r.join(prev, ["file", "i"], "left").join(nxt, ["file", "i"], "left")
    starts = r.withColumn("_st", F.when(F.col("prev_name").isNull() | (F.col("prev_name") != F.col("name")),
                                        F.col("i")).otherwise(F.lit(None)).cast("long"))
    starts = _running_max(starts, ["file"], "i", "_st", "run_start")
    k = F.col("i") - F.col("run_start")
    first_of_pair = (k % 2 == 0) & (F.col("next_name") == F.col("name"))
    second = k % 2 == 1
    recs = starts.select("file", "i", "rec_no")
    prev_rec = recs.select("file", (F.col("i") + 1).alias("i"), F.col("rec_no").alias("prev_rec"))
    out = starts.join(prev_rec, ["file", "i"], "left")
    return out.select(
        "file", "rec_no",
        F.when(first_of_pair | second, "pair").otherwise("single").alias("status"),
        F.when(first_of_pair, 1).when(second, 2).otherwise(0).cast("tinyint").alias("mate"),
        F.when(second, F.col("prev_rec")).otherwise(F.col("rec_no")).alias("pair_start"))


def _running_max(df: DataFrame, part: list[str], order: str, value: str, out: str, bin_size: int = 4096):
    """Running max of `value` (nulls ignored) by numeric `order`, in two levels."""
    b = df.withColumn("_bin", F.floor(F.col(order) / bin_size))
    bins = b.groupBy(*part, "_bin").agg(F.max(value).alias("_bm"))
    bins = bins.withColumn("_carry", F.max("_bm").over(
        Window.partitionBy(*part).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)))
    w = Window.partitionBy(*part, "_bin").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (b.join(bins.select(*part, "_bin", "_carry"), [*part, "_bin"])
            .withColumn(out, F.greatest(F.max(value).over(w), F.col("_carry")))
            .drop("_bin", "_carry"))


def read_units(records: DataFrame, pairs: DataFrame, interleaved: DataFrame, run_sheet: DataFrame) -> DataFrame:
    """(file, rec_no, unit_file, unit_rec): the unit (pair or single read) of every record."""
    sheet = F.broadcast(run_sheet.filter(F.col("layout") == "paired").select("file", "run_id", "mate"))
    paired = (pairs.select("run_id", "rec_no").join(sheet, "run_id")
              .withColumn("unit_file", F.first("file").over(Window.partitionBy("run_id", "rec_no").orderBy("mate")))
              .select("file", "rec_no", "unit_file", F.col("rec_no").alias("unit_rec")))
    inter = (interleaved.filter(F.col("status") == "pair")
             .select("file", "rec_no", F.col("file").alias("unit_file"), F.col("pair_start").alias("unit_rec")))
    grouped = paired.unionByName(inter)
    return (records.select("file", "rec_no").join(grouped, ["file", "rec_no"], "left")
            .select("file", "rec_no", F.coalesce("unit_file", "file").alias("unit_file"),
                    F.coalesce("unit_rec", "rec_no").alias("unit_rec")))


def shard_reads(units: DataFrame, n: int, ordered: bool = True) -> DataFrame:
    """Assign reads to n shards, mates together; ordered shards follow input order.

    Units are ranked globally (a range shuffle, never one task) and shard =
    rank * n / units, so shards are balanced and none is empty when there
    are at least n units. Unordered sharding ranks by a hash instead.
    """
    u = units.select("unit_file", "unit_rec").distinct()
    order = [F.col("unit_file"), F.col("unit_rec")] if ordered else [
        F.xxhash64("unit_file", "unit_rec"), F.col("unit_file"), F.col("unit_rec")]
    nparts = int(units.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = global_index(u, order, nparts, "u_idx", total_out="u_total")
    ranked = ranked.withColumn("shard", F.floor(F.col("u_idx") * n / F.col("u_total")).cast("int"))
    return units.join(ranked.select("unit_file", "unit_rec", "shard"), ["unit_file", "unit_rec"]).select(
        "file", "rec_no", "shard")


def write_fastq_reads(records: DataFrame, units: DataFrame) -> DataFrame:
    """FASTQ text lines per sample, units in (file, rec_no) order, mates adjacent.

    `records` carries sample, name, seq, qual; `units` comes from
    `read_units`. Pair mates get '/1' and '/2'; a read without qualities is
    written as FASTA. line_no restarts at 0 per sample and is a two-level
    prefix sum, so the sample that recurs in every run is not one task.
    """
    r = records.join(units, ["file", "rec_no"])
    size = F.count(F.lit(1)).over(Window.partitionBy("unit_file", "unit_rec"))
    r = r.withColumn("_usize", size)
    base = F.regexp_replace("name", r"/[12]$", "")
    r = (r.withColumn("_mate", F.when(F.col("_usize") > 1, F.row_number().over(
        Window.partitionBy("unit_file", "unit_rec").orderBy(F.col("file") != F.col("unit_file"), "rec_no"))).otherwise(0))
         .withColumn("_head", F.when(F.col("_mate") > 0, F.concat(base, F.lit("/"), F.col("_mate").cast("string")))
                     .otherwise(base))
         .withColumn("_nl", F.when(F.col("qual").isNull(), 2).otherwise(4)))
    # Order key: unit (file, rec) then mate; made numeric through a per-sample dense index.
    keyed = r
    nparts = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = global_index(keyed, [F.col("sample"), F.col("unit_file"), F.col("unit_rec"), F.col("_mate")],
                          nparts, "_g")
    ranked = prefix_sum(ranked, ["sample"], "_g", "_nl", "_first_line")
    lines = ranked.select("sample", "_first_line", F.posexplode(F.when(
        F.col("qual").isNull(), F.array(F.concat(F.lit(">"), "_head"), F.col("seq")))
        .otherwise(F.array(F.concat(F.lit("@"), "_head"), F.col("seq"), F.lit("+"), F.col("qual"))))
        .alias("_o", "text"))
    return lines.select("sample", (F.col("_first_line") + F.col("_o")).cast("long").alias("line_no"), "text")


def run_summary(fastq_rejects: DataFrame, all_records: DataFrame, filtered: DataFrame,
                adapters: DataFrame, lines: DataFrame) -> DataFrame:
    """Per FASTQ file: complete and incomplete records, bases, rejection reasons, adapter reads.

    `all_records` are complete records of every file (run sheet or not);
    `filtered` is `filter_reads` and `adapters` is `trim_adapters` output.
    """
    files = lines.select("file").distinct()
    rec = all_records.groupBy("file").agg(F.count(F.lit(1)).alias("records"),
                                          F.sum(F.length("seq")).alias("bases"))
    inc = fastq_rejects.groupBy("file").agg(F.count(F.lit(1)).alias("incomplete"))
    c = lambda r: F.count(F.when(F.col("reason") == r, 1)).alias(r)
    reasons = filtered.groupBy("file").agg(c("quality_length"), c("instrument_filter"), c("too_short"),
                                           c("too_many_n"))
    ad = adapters.groupBy("file").agg(F.count(F.when(F.col("clipped") > 0, 1)).alias("with_adapter"))
    out = files.join(rec, "file", "left").join(inc, "file", "left").join(reasons, "file", "left").join(ad, "file", "left")
    cols = ["records", "incomplete", "bases", "quality_length", "instrument_filter", "too_short", "too_many_n",
            "with_adapter"]
    return out.select("file", *[F.coalesce(F.col(x), F.lit(0)).cast("long").alias(x) for x in cols])
