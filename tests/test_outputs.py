"""Files and tables that jobs write, against the rows that they return."""

import os

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from strandworks.plans import jobs
from strandworks.sources.files import put_together


@pytest.fixture()
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def lines_of(path):
    with open(path, encoding="utf-8", newline="\n") as file:
        return file.read().split("\n")[:-1]


def visible(path):
    return sorted(f for f in os.listdir(path) if not f.startswith("."))


@pytest.mark.parametrize("job,name,key,ending", [(jobs.write_sam_shards, "sam-shards", "shard", ".sam"), (jobs.write_fastq_reads, "fastq-reads", "sample", ".fastq")])
def test_files_equal_the_lines(spark, folder, tmp_path, job, name, key, ending):
    want = {}
    for r in sorted(job(spark, folder, out=str(tmp_path)).collect(), key=lambda r: r.line_no):
        want.setdefault(f"{r[key]}{ending}", []).append(r.text)
    assert visible(tmp_path / name) == sorted(want)
    assert all(lines_of(tmp_path / name / file) == lines for file, lines in want.items())


def test_merged_and_sharded(spark, folder, tmp_path):
    merged = sorted(jobs.merge_sam_shards(spark, folder, out=str(tmp_path)).collect(), key=lambda r: r.line_no)
    assert lines_of(tmp_path / "merged-sam" / "all.sam") == [r.text for r in merged]
    shards = jobs.shard_reads(spark, folder, n=3, out=str(tmp_path)).groupBy("shard").count().collect()
    for r in shards:
        lines = lines_of(tmp_path / "read-shards" / f"{r.shard}.fastq")
        assert len([i for i in range(0, len(lines), 4) if lines[i][0] == "@"]) == r["count"]
    bins = jobs.bin_reads_by_gene(spark, folder, out=str(tmp_path)).groupBy("gene").count().collect()
    assert visible(tmp_path / "gene-reads") == sorted(f"{r.gene}.fastq" for r in bins) and bins


def test_rejected_rows_are_kept_aside(spark, folder, tmp_path):
    kept = jobs.load_fastq(spark, folder, out=str(tmp_path))
    counts = spark.read.parquet(str(tmp_path / "records-per-file")).agg(F.sum("kept"), F.sum("rejected")).first()
    assert counts[0] == kept.count() and counts[1] == spark.read.parquet(str(tmp_path / "incomplete-records")).count()
    reasons = jobs.filter_reads(spark, folder, out=str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "rejected-reads")).count() == reasons.filter("reason is not null").count() > 0


def test_a_failed_task_leaves_no_file(spark, tmp_path):
    rows = spark.range(4, numPartitions=1).select(F.lit("one").alias("file"), F.col("id").alias("number"), F.lit(1).cast("long").alias("written"),
                                                  F.lit(0).cast("long").alias("set_aside"), F.when(F.col("id") < 3, F.lit("x").cast("binary")).alias("data"))
    with pytest.raises(PythonException):  # a piece without data can't be written
        put_together(rows, str(tmp_path)).collect()
    assert visible(tmp_path) == []
    assert put_together(rows.filter("data is not null"), str(tmp_path), b"<", b">").first().written == 3
    assert (tmp_path / "one").read_bytes() == b"<xxx>"
