"""FASTQ text (one row per line) to read records.

Lines `4n .. 4n+3` of a file form record n. Records are assembled with one
shuffle on (file, record number); each group holds four rows, so there is no
skew however large a file is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.seq import strip_cr


@dataclass
class FastqLoad:
    records: DataFrame  # file, rec_no, name, comment, seq, qual
    rejects: DataFrame  # file, rec_no, reason, n_lines


def split_header(line) -> tuple:
    """(name, comment) from an '@name comment' line."""
    name = F.regexp_extract(line, r"^[@>]([^ \t]*)", 1)
    comment = F.when(line.rlike(r"^[@>][^ \t]*[ \t]"),
                     F.regexp_extract(line, r"^[@>][^ \t]*[ \t](.*)$", 1))
    return name, comment


def load_fastq(lines: DataFrame) -> FastqLoad:
    """Parse FASTQ lines (file, line_no, text) into complete records.

    A record is complete when all four lines exist, the first starts with '@'
    and the third with '+'. seq and qual are kept as written (case, length and
    a leading '@' in qualities are legal). Incomplete records are set aside
    with a reason.
    """
    l = lines.select("file", "line_no", strip_cr("text").alias("text"))
    slot = F.col("line_no") % 4
    grouped = (l.groupBy("file", F.floor(F.col("line_no") / 4).alias("rec_no"))
               .agg(*[F.max(F.when(slot == i, F.col("text"))).alias(f"l{i}") for i in range(4)],
                    F.count(F.lit(1)).alias("n_lines")))
    complete = (F.col("l0").isNotNull() & F.col("l1").isNotNull() & F.col("l2").isNotNull()
                & F.col("l3").isNotNull() & F.col("l0").startswith("@") & F.col("l2").startswith("+"))
    name, comment = split_header(F.col("l0"))
    records = grouped.filter(complete).select(
        "file", "rec_no", name.alias("name"), comment.alias("comment"),
        F.col("l1").alias("seq"), F.col("l3").alias("qual"))
    reason = (F.when(F.col("n_lines") < 4, "missing_lines")
              .when(~F.col("l0").startswith("@"), "bad_header")
              .otherwise("bad_separator"))
    rejects = grouped.filter(~complete).select("file", "rec_no", reason.alias("reason"), "n_lines")
    return FastqLoad(records, rejects)


def load_counts(load: FastqLoad) -> DataFrame:
    """Kept and rejected record counts per file."""
    kept = load.records.groupBy("file").agg(F.count(F.lit(1)).alias("kept"))
    rej = load.rejects.groupBy("file").agg(F.count(F.lit(1)).alias("rejected"))
    return (kept.join(rej, "file", "full")
            .select("file", F.coalesce("kept", F.lit(0)).alias("kept"),
                    F.coalesce("rejected", F.lit(0)).alias("rejected")))


def with_run_sheet(records: DataFrame, run_sheet: DataFrame) -> DataFrame:
    """Attach sample, library, read group, layout, offset and mate to records.

    Only files listed in the run sheet are kept. The run sheet has one row
    per file (bounded by the number of sequencing runs), so it is broadcast.
    mate is the sheet's mate for paired files; otherwise 1 or 2 from a
    '/1' or '/2' name suffix, else 0.
    """
    sheet = run_sheet.select("file", "sample", "library", "read_group", "layout",
                             "quality_offset", F.col("mate").alias("sheet_mate"), "adapter")
    mate = (F.when(F.col("layout") == "paired", F.col("sheet_mate"))
            .when(F.col("name").endswith("/1"), 1)
            .when(F.col("name").endswith("/2"), 2)
            .otherwise(0)).cast("tinyint")
    return (records.join(F.broadcast(sheet), "file")
            .withColumn("mate", mate).drop("sheet_mate"))
