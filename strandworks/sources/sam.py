"""SAM fields to typed alignment rows, ALT maps, and SAM text writers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.sam import UNMAPPED, REVERSE, cigar_sum, has_flag, parse_tags, tag_int
from ..functions.seq import strip_cr

FIELDS = ["qname", "flag", "rname", "pos", "mapq", "cigar", "rnext", "pnext", "tlen", "seq", "qual"]


def load_sam_records(sam: DataFrame) -> DataFrame:
    """Typed alignment rows from raw SAM fields.

    '*' becomes null for rname, cigar, seq and qual; 0 becomes null for pos
    and pnext; rnext '=' is resolved to rname and '*' to null. Tags become a
    map plus typed nm and as_score columns. Repeated rows stay repeated.
    """
    star = lambda c: F.when(F.col(c) != "*", F.col(c))
    zero = lambda c: F.when(F.col(c) != 0, F.col(c))
    tags = parse_tags(F.col("tags"))
    return (sam.select(
        "qname", "flag", star("rname").alias("rname"), zero("pos").alias("pos"), "mapq",
        star("cigar").alias("cigar"),
        F.when(F.col("rnext") == "=", star("rname")).when(F.col("rnext") != "*", F.col("rnext")).alias("rnext"),
        zero("pnext").alias("pnext"), "tlen", star("seq").alias("seq"), star("qual").alias("qual"),
        tags.alias("tags"), "file")
        .withColumn("nm", tag_int("tags", "NM"))
        .withColumn("as_score", tag_int("tags", "AS"))
        .select("qname", "flag", "rname", "pos", "mapq", "cigar", "rnext", "pnext", "tlen",
                "seq", "qual", "tags", "nm", "as_score", "file"))


def distinct_records(sam: DataFrame) -> DataFrame:
    """Typed rows with verbatim repeats removed (a repeat is a copy, not evidence)."""
    return load_sam_records(sam.dropDuplicates(
        ["qname", "flag", "rname", "pos", "mapq", "cigar", "rnext", "pnext", "tlen", "seq", "qual",
         "tags", "file"]))


@dataclass
class AltMapLoad:
    alt_map: DataFrame   # one row per ALT contig
    rejects: DataFrame   # malformed lines


def load_alt_map(lines: DataFrame) -> AltMapLoad:
    """ALT-to-primary alignments (SAM text lines) to one row per ALT contig.

    Header lines are skipped; lines with fewer than 11 fields are set aside;
    verbatim repeats count once. Every first-field name is an ALT contig.
    """
    body = (lines.select("line_id", strip_cr("text").alias("text"))
            .filter(~F.col("text").startswith("@")).filter(F.col("text") != "")
            .withColumn("f", F.split("text", "\t")))
    rejects = body.filter(F.size("f") < 11).select("line_id", "text", F.lit("too_few_fields").alias("reason"))
    good = body.filter(F.size("f") >= 11).dropDuplicates(["text"])
    f = lambda i: F.col("f").getItem(i)
    rows = good.select(
        "line_id", f(0).alias("alt_name"), f(1).try_cast("int").alias("flag"), f(2).alias("rname0"),
        f(3).try_cast("long").alias("pos0"), f(5).alias("cigar0"),
        parse_tags(F.array_join(F.slice("f", 12, 1_000_000), "\t")).alias("tags"))
    mapped = ~has_flag("flag", UNMAPPED) & (F.col("rname0") != "*")
    rows = rows.withColumn("mapped", F.coalesce(mapped, F.lit(False)))
    m = F.col("mapped")
    start = F.col("pos0") - 1
    # Several distinct lines may name one contig; keep the first by line id.
    first = Window.partitionBy("alt_name").orderBy("line_id")
    alt = (rows.withColumn("_r", F.row_number().over(first)).filter("_r = 1")
           .select("alt_name", "mapped",
                   F.when(m, F.col("rname0")).alias("rname"),
                   F.when(m, start).alias("start"),
                   F.when(m, start + cigar_sum("cigar0", "MDN=X")).alias("end"),
                   F.when(m, has_flag("flag", REVERSE)).otherwise(F.lit(False)).alias("is_rev"),
                   F.when(m, F.col("cigar0")).alias("cigar"),
                   F.when(m, cigar_sum("cigar0", "MIS=X")).alias("alt_len"),
                   F.when(m, tag_int("tags", "NM")).alias("nm")))
    return AltMapLoad(alt, rejects)


def sam_line(df: DataFrame) -> F.Column:
    """The SAM record text of a raw `sam_records` row: 11 fields, then tags."""
    fields = F.concat_ws("\t", *[F.col(c).cast("string") for c in FIELDS])
    return F.when((F.col("tags").isNull()) | (F.col("tags") == ""), fields).otherwise(
        F.concat_ws("\t", fields, F.col("tags")))


def sam_header_lines(contigs: DataFrame, alt_names: DataFrame) -> DataFrame:
    """'@SQ' lines (h_no, text) in rid order; ALT contigs carry 'AH:*'.

    Bounded by the number of contigs.
    """
    alts = alt_names.select(F.col("alt_name").alias("name")).distinct().withColumn("is_alt", F.lit(True))
    return (contigs.join(F.broadcast(alts), "name", "left")
            .select(F.col("rid").cast("long").alias("h_no"),
                    F.concat(F.lit("@SQ\tSN:"), F.col("name"), F.lit("\tLN:"), F.col("len").cast("string"),
                             F.when(F.col("is_alt"), F.lit("\tAH:*")).otherwise(F.lit(""))).alias("text")))


def check_read_group(rg_line: str) -> None:
    """A read-group line must start with '@RG' and carry an ID of at most 255 characters."""
    if not rg_line.startswith("@RG"):
        raise ValueError("read-group line must start with '@RG'")
    ids = [f[3:] for f in rg_line.split("\t") if f.startswith("ID:")]
    if not ids:
        raise ValueError("read-group line has no ID")
    if len(ids[0]) > 255:
        raise ValueError("read-group ID is longer than 255 characters")


def sam_shard_lines(sam: DataFrame, contigs: DataFrame, alt_names: DataFrame, n_shards: int,
                    rg_line: str, program_line: str = "@PG\tID:strandworks\tPN:strandworks") -> DataFrame:
    """Lines (shard, line_no, text) of n self-contained SAM shards.

    Rows of one qname go to one shard (hash of the name). Each shard starts
    with the same header: @SQ lines (bounded by the contig count), the
    read-group line and one @PG line. Line numbers within a shard come from
    a global rank minus the shard's first rank, so no step is one task.
    """
    from ..operators.ordering import global_index

    check_read_group(rg_line)
    sq = sam_header_lines(contigs, alt_names)
    h = sq.count() + 2
    header = (sq.unionByName(sq.sparkSession.createDataFrame(
        [(10**15, rg_line), (10**15 + 1, program_line)], "h_no long, text string"))
        .withColumn("_h", F.row_number().over(Window.orderBy("h_no")) - 1))
    body = sam.select(F.pmod(F.xxhash64("qname"), F.lit(n_shards)).cast("int").alias("shard"),
                      "qname", "flag", sam_line(sam).alias("text"))
    nparts = int(sam.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = global_index(body, [F.col("shard"), F.col("qname"), F.col("flag"), F.col("text")], nparts, "_g")
    first = ranked.groupBy("shard").agg(F.min("_g").alias("_g0"))
    body_lines = (ranked.join(F.broadcast(first), "shard")
                  .select("shard", (F.col("_g") - F.col("_g0") + h).alias("line_no"), "text"))
    head_lines = header.select(F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))).alias("shard"),
                               F.col("_h").cast("long").alias("line_no"), "text")
    return head_lines.select("shard", "line_no", "text").unionByName(body_lines)


def merged_sam_lines(sam: DataFrame, contigs: DataFrame, alt_names: DataFrame) -> DataFrame:
    """One SAM text: @SQ header, then every record ordered by file, qname, flag and text.

    The order is a range shuffle with per-partition numbering; only writing
    the single output file is serial.
    """
    from ..operators.ordering import global_index

    sq = sam_header_lines(contigs, alt_names)
    h = sq.count()
    header = sq.select((F.row_number().over(Window.orderBy("h_no")) - 1).cast("long").alias("line_no"), "text")
    body = sam.select("file", "qname", "flag", sam_line(sam).alias("text"))
    nparts = int(sam.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = global_index(body, [F.col("file"), F.col("qname"), F.col("flag"), F.col("text")], nparts, "_g")
    return header.unionByName(ranked.select((F.col("_g") + h).alias("line_no"), "text"))
