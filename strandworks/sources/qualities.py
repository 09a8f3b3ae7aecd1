"""Reads delivered as FASTA with their qualities in a second file of numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.seq import strip_cr
from ..operators.ordering import prefix_sum


def numbered_records(lines: DataFrame, joined_by: str, out: str) -> DataFrame:
    """(batch, rec_no, header, `out`): the records of FASTA-like lines, with their body lines joined.

    rec_no counts the headers of a batch from 0. It comes from a running sum in two levels, so a large
    file is many tasks. Lines before the first header belong to no record.
    """
    cleaned = lines.select("batch", "line_no", strip_cr("text").alias("text"))
    is_header = F.col("text").startswith(">")
    marked = cleaned.withColumn("_head", is_header.cast("long"))
    counted = prefix_sum(marked, ["batch"], "line_no", "_head", "_n", inclusive=True).filter("_n > 0")
    body = F.array_sort(F.collect_list(F.when(~is_header, F.struct("line_no", "text"))))
    return counted.groupBy("batch", (F.col("_n") - 1).alias("rec_no")).agg(
        F.max(F.when(is_header, F.substring("text", 2, 1_000_000))).alias("header"),
        F.array_join(F.transform(body, lambda x: x["text"]), joined_by).alias(out))


def attach_qualities(reads: DataFrame, qualities: DataFrame) -> DataFrame:
    """One FASTQ record per FASTA read: (batch, rec_no, name, comment, seq, qual, status).

    The n-th read of a batch belongs to the n-th quality record. Qualities are written with an offset
    of 33. Where they can't be used, qual is null and status says why: `no_qualities` (the record is
    missing), `other_name` (it names another read) or `other_length` (more or fewer numbers than bases).
    """
    bases = numbered_records(reads, "", "seq")
    numbers = numbered_records(qualities, " ", "numbers").select(
        "batch", "rec_no", F.regexp_extract("header", r"^\S*", 0).alias("_name"),
        F.regexp_extract_all("numbers", F.lit(r"(\d+)"), 1).alias("_q"))
    name = F.regexp_extract("header", r"^\S*", 0)
    status = (F.when(F.col("_q").isNull(), "no_qualities").when(F.col("_name") != name, "other_name")
              .when(F.size("_q") != F.length("seq"), "other_length").otherwise("ok"))
    text = F.array_join(F.transform("_q", lambda q: F.chr(q.cast("int") + 33)), "")
    return (bases.join(numbers, ["batch", "rec_no"], "left").withColumn("status", status)
            .select("batch", "rec_no", name.alias("name"),
                    F.nullif(F.trim(F.regexp_replace("header", r"^\S*", "")), F.lit("")).alias("comment"),
                    "seq", F.when(F.col("status") == "ok", text).alias("qual"), "status"))
