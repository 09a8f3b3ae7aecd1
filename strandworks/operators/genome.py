"""Genome-side jobs over tiles: catalog, ambiguous runs, composition, lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.sam import ref_length
from ..sources.fasta import Genome, TILE_WIDTH

# Bin width for interval joins on genome coordinates (positions >> 13).
POS_BIN = 8192


def ambiguous_runs(tiles: DataFrame, tile_width: int = TILE_WIDTH) -> DataFrame:
    """Maximal runs of one and the same non-ACGT character: (rid, start, len, base).

    Inside a tile, the text alternates between ACGT stretches and non-ACGT
    chunks; both are split out with linear-time patterns, a chunk's start is
    a prefix sum of the lengths before it, and a chunk is cut into runs of
    one character. Only runs touching a tile edge can continue in the next
    tile, so only those few rows take part in the cross-tile merge.
    """
    t = tiles.select("rid", "tile", "start", "seq", F.length("seq").alias("tlen"),
                     F.split("seq", "[^ACGT]+", -1).alias("_acgt"),
                     F.regexp_extract_all("seq", F.lit("[^ACGT]+"), 0).alias("_amb"))
    chunks = (t.select("rid", "tile", "start", "tlen", "_acgt", F.posexplode("_amb").alias("i", "chunk"))
              .withColumn("_step", F.length(F.col("_acgt")[F.col("i")]) + F.length("chunk")))
    w = Window.partitionBy("rid", "tile").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    chunks = chunks.withColumn("c0", F.sum("_step").over(w) - F.length("chunk"))
    # A chunk such as "NNRN" holds several runs of one character each.
    runs = (chunks.select("rid", "tile", "start", "tlen", "c0",
                          F.posexplode(F.regexp_extract_all("chunk", F.lit(r"(.)\1*"), 0)).alias("k", "run"))
            .withColumn("r0", F.col("c0") + F.coalesce(F.sum(F.length("run")).over(
                Window.partitionBy("rid", "tile", "c0").orderBy("k").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0))))
    runs = runs.select(
        "rid", "tile", (F.col("start") + F.col("r0")).alias("start"), F.length("run").alias("len"),
        F.substring("run", 1, 1).alias("base"), (F.col("start") + F.col("r0") + F.length("run")).alias("end"),
        (F.col("r0") == 0).alias("at_left"), (F.col("r0") + F.length("run") == F.col("tlen")).alias("at_right"))
    inner = runs.filter(~F.col("at_left") & ~F.col("at_right")).select("rid", "start", "len", "base")
    edge = runs.filter(F.col("at_left") | F.col("at_right"))
    w = Window.partitionBy("rid").orderBy("start")
    merged = (edge.withColumn("brk", F.when(
        (F.lag("end").over(w) == F.col("start")) & (F.lag("base").over(w) == F.col("base")), 0).otherwise(1))
        .withColumn("grp", F.sum("brk").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("rid", "grp").agg(F.min("start").alias("start"), F.sum("len").alias("len"),
                                    F.first("base").alias("base"))
        .select("rid", "start", "len", "base"))
    return (inner.unionByName(merged)
            .select(F.col("rid").cast("int"), F.col("start").cast("long"), F.col("len").cast("int"), "base"))


def contig_catalog(genome: Genome, holes: DataFrame, alt_map: DataFrame) -> DataFrame:
    """One row per contig: length, offset, ambiguous-base and hole counts, ALT flag."""
    n_amb = genome.tiles.groupBy("rid").agg(
        F.sum(F.length(F.regexp_replace("seq", "[ACGT]", ""))).alias("n_amb"))
    n_holes = holes.groupBy("rid").agg(F.count(F.lit(1)).alias("n_holes"))
    alts = alt_map.select(F.col("alt_name").alias("name")).distinct().withColumn("is_alt", F.lit(True))
    return (genome.contigs.join(n_amb, "rid", "left").join(n_holes, "rid", "left")
            .join(F.broadcast(alts), "name", "left")
            .select(F.col("rid").cast("int"), "name", "comment", F.col("len").cast("long"),
                    F.col("offset").cast("long"),
                    F.coalesce("n_amb", F.lit(0)).cast("long").alias("n_amb"),
                    F.coalesce("n_holes", F.lit(0)).cast("int").alias("n_holes"),
                    F.coalesce("is_alt", F.lit(False)).alias("is_alt")))


def compose_genome(genome: Genome, files=("primary.fa", "hla.fa", "decoy.fa"),
                   exclude: str = "_alt_") -> DataFrame:
    """Union of the contigs of the listed files, except names matching `exclude`.

    new_rid ranks by the file's place in the list, then the original rid.
    Returns (new_rid, name, file, len, offset). Fails when a name occurs in two
    included files. The composed tiles are `composed_tiles(...)`.
    """
    order = F.array_position(F.array(*[F.lit(f) for f in files]), F.col("file"))
    keep = genome.contigs.filter(order > 0)
    if exclude:
        keep = keep.filter(~F.col("name").rlike(exclude))
    dup = Window.partitionBy("name")
    keep = keep.withColumn("_n_files", F.size(F.collect_set("file").over(dup)))
    keep = keep.withColumn("_chk", F.when(F.col("_n_files") > 1, F.raise_error(
        F.concat(F.lit("contig name in two genome files: "), F.col("name")))))
    # Bounded by the number of contigs; a single ordered window is fine.
    return (keep.select("rid", "name", "file", "len", "_chk", order.alias("_o"))
            .withColumn("new_rid", (F.row_number().over(Window.orderBy("_o", "rid")) - 1).cast("int"))
            .withColumn("offset", F.coalesce(F.sum("len").over(
                Window.orderBy("_o", "rid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("long"))
            .filter(F.col("_chk").isNull())
            .select("new_rid", "name", "file", F.col("len").cast("long"), "offset", "rid"))


def composed_tiles(genome: Genome, composed: DataFrame) -> DataFrame:
    """Tiles of the composed genome, renumbered to new_rid."""
    return (genome.tiles.join(F.broadcast(composed.select("rid", "new_rid")), "rid")
            .select(F.col("new_rid").alias("rid"), "name", "tile", "start", "seq"))


def fetch_windows(intervals: DataFrame, tiles: DataFrame, rid_col: str = "rid", start_col: str = "start",
                  end_col: str = "end", out_col: str = "ref_seq", key_cols: list[str] | None = None,
                  tile_width: int = TILE_WIDTH) -> DataFrame:
    """Range lookup of genome text for [start, end) on contig rid.

    The range becomes the tiles it touches (explode), an equi-join on
    (rid, tile), then an ordered concatenation per interval. `key_cols` must
    identify an interval. The window is clamped to the contig's tiles.
    """
    keys = key_cols or [rid_col, start_col, end_col]
    iv = (intervals.select(*{*keys, rid_col, start_col, end_col})
          .filter(F.col(end_col) > F.col(start_col))
          .withColumn("_t", F.explode(F.sequence(F.floor(F.col(start_col) / tile_width),
                                                 F.floor((F.col(end_col) - 1) / tile_width)))))
    t = tiles.select(F.col("rid").alias(rid_col), F.col("tile").alias("_t"), F.col("start").alias("_ts"),
                     F.col("seq").alias("_seq"))
    parts = (iv.join(t, [rid_col, "_t"])
             .withColumn("_a", F.greatest(F.col(start_col), F.col("_ts")))
             .withColumn("_b", F.least(F.col(end_col), F.col("_ts") + F.length("_seq")))
             .filter(F.col("_b") > F.col("_a"))
             .withColumn("_piece", F.expr("substring(_seq, int(_a - _ts) + 1, int(_b - _a))")))
    return (parts.groupBy(*keys)
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_t", "_piece"))),
                                          lambda x: x["_piece"]), "").alias(out_col)))


def fetch_region_sequences(regions: DataFrame, genome: Genome) -> DataFrame:
    """Genome text under each interval, clamped to the contig; null on unknown contigs."""
    names = F.broadcast(genome.contigs.select(F.col("name").alias("rname"), "rid", F.col("len").alias("_len")))
    iv = regions.join(names, "rname", "left")
    keys = ["rname", "start", "end", "gene"]
    seqs = fetch_windows(iv.filter(F.col("rid").isNotNull()).withColumn("_e", F.least("end", "_len")),
                         genome.tiles, end_col="_e", out_col="seq", key_cols=keys + ["rid"])
    return (iv.join(seqs.drop("rid"), keys, "left")
            .select("rname", "start", "end", "gene",
                    F.when(F.col("rid").isNull(), F.lit(None).cast("string"))
                    .otherwise(F.coalesce("seq", F.lit(""))).alias("seq")))


def count_ambiguous_bases(records: DataFrame, holes: DataFrame, genome: Genome) -> DataFrame:
    """Ambiguous genome bases under each placed alignment's reference span.

    Interval join of spans with holes: both sides carry the position bins
    they touch, joined on (rid, bin); a pair is counted only in the bin of
    the larger start so that no overlap is counted twice.
    """
    names = F.broadcast(genome.contigs.select(F.col("name").alias("rname"), "rid"))
    keys = ["qname", "flag", "rname", "pos", "cigar"]
    spans = (records.filter(F.col("rname").isNotNull() & F.col("cigar").isNotNull())
             .select(*keys).distinct()
             .join(names, "rname")
             .withColumn("s", F.col("pos") - 1)
             .withColumn("e", F.col("s") + ref_length("cigar")))
    h = holes.select("rid", F.col("start").alias("hs"), (F.col("start") + F.col("len")).alias("he"))
    overlaps = interval_overlap(spans, h, "rid", "s", "e", "hs", "he")
    xn = overlaps.groupBy(*keys).agg(F.sum("overlap").alias("xn"))
    return (spans.join(xn, keys, "left")
            .select(*keys, F.coalesce("xn", F.lit(0)).cast("long").alias("xn")))


def interval_overlap(left: DataFrame, right: DataFrame, key: str, ls: str, le: str, rs: str, re_: str,
                     bin_width: int = POS_BIN) -> DataFrame:
    """Pairs of overlapping half-open intervals on the same `key`, with overlap length.

    Both sides are exploded into the bins they touch and equi-joined on
    (key, bin); each pair is kept only in the bin holding the larger start,
    so it appears once. Intervals are short relative to the bin, so the
    explosion is a small constant factor.
    """
    lb = left.withColumn("_bin", F.explode(F.sequence(F.floor(F.col(ls) / bin_width),
                                                       F.floor((F.greatest(F.col(le), F.col(ls) + 1) - 1) / bin_width))))
    rb = right.withColumn("_bin", F.explode(F.sequence(F.floor(F.col(rs) / bin_width),
                                                        F.floor((F.greatest(F.col(re_), F.col(rs) + 1) - 1) / bin_width))))
    j = lb.join(rb, [key, "_bin"])
    ov = F.least(F.col(le), F.col(re_)) - F.greatest(F.col(ls), F.col(rs))
    home = F.floor(F.greatest(F.col(ls), F.col(rs)) / bin_width) == F.col("_bin")
    return j.filter(home & (ov > 0)).withColumn("overlap", ov).drop("_bin")

