"""Session helpers: building a session, reading tables, cutting lineage."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Tables that describe the reference genome; they stay the same size as the
# read data grows, so their derived forms (contig catalog, headers) are
# bounded by the number of contigs.
REFERENCE_TABLES = ("genome_lines", "alt_map_lines", "gene_regions", "exon_lines")


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "strandworks", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session tuned for the library's plans.

    AQE is on so that shuffle partition counts coalesce at runtime and skewed
    join partitions (a hot k-mer, a hot library) are split.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, which may start in a folder that doesn't hold it."""
    if spark.conf.get("spark.strandworks.shipped", None) == spark.sparkContext.applicationId:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="strandworks-"), "strandworks-package.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, names in os.walk(package):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(package)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set("spark.strandworks.shipped", spark.sparkContext.applicationId)


def broadcast_by_measured_size(spark: SparkSession) -> None:
    """Let Spark broadcast a side of a join by its measured size only, never by an estimate.

    Estimates come from the compressed files behind a table. The k-mers and alignments made from them are
    hundreds of times larger, and a broadcast holds all of them in the driver. The session's threshold then
    applies to the size of finished shuffles. Tables that the code marks as small are broadcast as before.
    """
    estimated, measured = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"
    if spark.conf.get("spark.sql.adaptive.enabled") == "true" and spark.conf.get(estimated) != "-1":
        if spark.conf.get(measured, None) is None:
            spark.conf.set(measured, spark.conf.get(estimated))
        spark.conf.set(estimated, "-1")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the session.

    On a cluster `spark.checkpoint.dir` must name a shared file system. Only a
    local session may leave it out; it then gets a temporary folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    local = tempfile.mkdtemp(prefix="strandworks-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder.

    Used where a plan is reused by several branches or grows long; a lost
    executor then recomputes from the checkpoint, not from the raw text.
    """
    checkpoint_dir(df.sparkSession)
    # Persist first: writing a checkpoint re-runs the plan unless it is cached.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh path under the checkpoint folder for an intermediate table."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{label}-{uuid.uuid4().hex}")


def task_slots(spark: SparkSession, per_core: int = 2) -> int:
    """Partitions for CPU-heavy Python stages: a few per core of the cluster, and no fewer than its shuffles have."""
    return max(1, spark.sparkContext.defaultParallelism * per_core, int(spark.conf.get("spark.sql.shuffle.partitions")))
