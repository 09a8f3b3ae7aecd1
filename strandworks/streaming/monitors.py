"""Structured Streaming jobs that keep run and alignment counts current.

Each job reads its input table as a file stream (new Parquet files in a
folder), keeps state in Spark's streaming state store under a checkpoint,
and writes its current view to a sink folder with `foreachBatch`. A
micro-batch writes only to a folder named by its batch id, overwriting it,
so a batch replayed after a restart replaces its own output instead of
adding to it; readers take the latest version of each key. Restarting from
the checkpoint therefore neither loses nor double counts input.

- `read_qc_stream`: FASTQ lines arrive in any order; a streaming aggregation
  keyed by (file, record) gathers the four lines of each record, and the
  per-file counts of `run_summary` are computed over the current records.
- `mapping_summary_stream`: SAM records, with verbatim repeats removed by a
  streaming de-duplication on a hash of the whole row, feed a streaming
  aggregation per read group (complete mode: one row per read group).
- `insert_size_stream`: de-duplicated SAM rows that can form pairs are kept
  in a row store; the insert-size statistics are recomputed from it.
- `align_reads_stream`: FASTQ files arriving in a folder are aligned batch
  by batch; the union of the batch outputs equals a batch run over all files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sam import SECONDARY, SUPPLEMENTARY, UNMAPPED, lacks_flag
from ..functions.seq import strip_cr
from ..operators import alignments as A
from ..operators import pairing as P
from ..operators import reads as R
from ..sources.fastq import split_header, with_run_sheet
from ..sources.sam import load_sam_records

FASTQ_LINE_SCHEMA = "line_id long, file string, line_no long, text string"
SAM_SCHEMA = ("qname string, flag int, rname string, pos long, mapq int, cigar string, rnext string, "
              "pnext long, tlen long, seq string, qual string, tags string, file string")


def file_stream(spark: SparkSession, folder: str, pattern: str, schema: str) -> DataFrame:
    """Parquet files matching `pattern` in `folder`, read as a stream."""
    return (spark.readStream.schema(schema).option("basePath", folder)
            .parquet(os.path.join(folder, pattern)))


def _versioned_writer(out_dir: str):
    """foreachBatch body: write the batch's rows under batch=<id>, replacing a replayed batch."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}"))
    return write


def _latest(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """Latest version of each key across the batch folders."""
    df = spark.read.option("basePath", out_dir).parquet(os.path.join(out_dir, "batch=*"))
    cols = [c for c in df.columns if c not in keys and c != "batch"]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch").alias("_v"))
    return latest.select(*keys, "_v.*")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def record_stream(lines: DataFrame) -> DataFrame:
    """Streaming aggregation: the four lines of each (file, rec_no) as they arrive."""
    l = lines.select("file", "line_no", strip_cr("text").alias("text"))
    slot = F.col("line_no") % 4
    return (l.groupBy("file", F.floor(F.col("line_no") / 4).alias("rec_no"))
            .agg(*[F.max(F.when(slot == i, F.col("text"))).alias(f"l{i}") for i in range(4)],
                 F.count(F.lit(1)).alias("n_lines")))


def summarize_records(records: DataFrame, run_sheet: DataFrame) -> DataFrame:
    """`run_summary` counts from gathered records (l0..l3 per file and rec_no)."""
    complete = (F.col("l0").isNotNull() & F.col("l1").isNotNull() & F.col("l2").isNotNull()
                & F.col("l3").isNotNull() & F.col("l0").startswith("@") & F.col("l2").startswith("+"))
    name, comment = split_header(F.col("l0"))
    good = records.filter(complete).select("file", "rec_no", name.alias("name"), comment.alias("comment"),
                                           F.col("l1").alias("seq"), F.col("l3").alias("qual"))
    bad = records.filter(~complete).select("file", "rec_no")
    norm = R.normalize_reads(with_run_sheet(good, run_sheet))
    files = records.select("file").distinct()
    return R.run_summary(bad, good, R.filter_reads(norm), R.trim_adapters(norm), files)


def read_qc_stream(spark: SparkSession, lines_folder: str, run_sheet: DataFrame, work_dir: str,
                   pattern: str = "fastq_lines*.parquet") -> DataFrame:
    """Run the FASTQ monitoring stream to the end of the available input; return per-file counts."""
    records_dir = os.path.join(work_dir, "records")
    q = (record_stream(file_stream(spark, lines_folder, pattern, FASTQ_LINE_SCHEMA))
         .writeStream.outputMode("update").foreachBatch(_versioned_writer(records_dir))
         .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
         .trigger(availableNow=True).start())
    _run(q)
    return summarize_records(_latest(spark, records_dir, ["file", "rec_no"]), run_sheet)


def _dedup_rows(sam: DataFrame) -> DataFrame:
    """Streaming de-duplication of verbatim repeats on a 128-bit hash of the row."""
    row = F.to_json(F.struct(*[F.col(c) for c in sam.columns]))
    return sam.withColumn("_row", F.md5(row)).dropDuplicates(["_row"])


def mapping_summary_stream(spark: SparkSession, sam_folder: str, work_dir: str,
                           pattern: str = "sam_records*.parquet") -> DataFrame:
    """Run the alignment-count stream to the end of the available input; return counts per read group."""
    out_dir = os.path.join(work_dir, "summary")
    sam = _dedup_rows(file_stream(spark, sam_folder, pattern, SAM_SCHEMA))
    typed = (sam.withColumn("read_group", F.regexp_extract(F.concat(F.lit("\t"), F.coalesce("tags", F.lit("")),
                                                                    F.lit("\t")), r"\tRG:[^:\t]*:([^\t]*)\t", 1))
             .withColumn("read_group", F.when(F.col("read_group") != "", F.col("read_group")))
             .withColumn("rname", F.when(F.col("rname") != "*", F.col("rname")))
             .withColumn("rnext", F.when(F.col("rnext") == "=", F.col("rname"))
                         .when(F.col("rnext") != "*", F.col("rnext"))))
    counts = A.summary_counts(typed)
    q = (counts.writeStream.outputMode("complete").foreachBatch(_versioned_writer(out_dir))
         .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
         .trigger(availableNow=True).start())
    _run(q)
    return _latest(spark, out_dir, ["read_group"])


def insert_size_stream(spark: SparkSession, sam_folder: str, work_dir: str,
                       pattern: str = "sam_records*.parquet") -> DataFrame:
    """Run the insert-size stream to the end of the available input; return the statistics."""
    rows_dir = os.path.join(work_dir, "rows")
    sam = _dedup_rows(file_stream(spark, sam_folder, pattern, SAM_SCHEMA))
    useful = sam.filter(lacks_flag("flag", SECONDARY) & lacks_flag("flag", SUPPLEMENTARY)
                        & lacks_flag("flag", UNMAPPED))
    q = (useful.writeStream.outputMode("append").foreachBatch(_versioned_writer(rows_dir))
         .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
         .trigger(availableNow=True).start())
    _run(q)
    rows = _latest(spark, rows_dir, ["_row"]).drop("_row")
    return P.insert_size_stats(load_sam_records(rows))


def align_reads_stream(spark: SparkSession, lines_folder: str, run_sheet: DataFrame, tiles: DataFrame,
                       contigs: DataFrame, work_dir: str, pattern: str = "fastq_lines*.parquet") -> DataFrame:
    """Align FASTQ files as they arrive: each micro-batch's complete files are aligned and their
    SAM rows written under the batch's folder; the union of the folders is the result.

    Files arrive whole, so a micro-batch holds complete records. A replayed
    batch overwrites its own folder, so restarts neither lose nor repeat rows.
    """
    from ..plans.align import align_reads
    from ..sources.fastq import load_fastq

    out_dir = os.path.join(work_dir, "sam")

    def align_batch(df: DataFrame, batch_id: int) -> None:
        records = with_run_sheet(load_fastq(df).records, run_sheet)
        reads = R.normalize_reads(records)
        keep = R.filter_reads(reads).filter("keep").select("file", "rec_no")
        rows = align_reads(reads.join(keep, ["file", "rec_no"]), tiles, contigs)
        rows.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}"))

    q = (file_stream(spark, lines_folder, pattern, FASTQ_LINE_SCHEMA)
         .writeStream.foreachBatch(align_batch)
         .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
         .trigger(availableNow=True).start())
    _run(q)
    return spark.read.option("basePath", out_dir).parquet(os.path.join(out_dir, "batch=*")).drop("batch")
