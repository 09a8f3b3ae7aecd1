"""Tables of intermediate rows, written once to the cluster's shared folder and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strandworks.session import scratch_path


#: Spark's default is 10,000; that many long texts are too much for one task's memory.
BATCH_ROWS = 1_000


def limit_batches(spark: SparkSession) -> None:
    """Send fewer rows to Python at once, unless the session sets a number of its own."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(key) == "10000":
        spark.conf.set(key, BATCH_ROWS)


class Workspace:
    """Writes intermediate tables below the shared checkpoint folder.

    A written table cuts the lineage: after the loss of an executor, tasks read it again instead
    of repeating the work behind it. `drop` removes a table that this workspace wrote itself.
    """

    def __init__(self, spark: SparkSession):
        limit_batches(spark)
        self.spark = spark
        self._paths: dict[int, str] = {}

    def save(self, rows: DataFrame, label: str) -> DataFrame:
        path = scratch_path(self.spark, label)
        rows.write.parquet(path)
        saved = self.spark.read.schema(rows.schema).parquet(path)
        self._paths[id(saved)] = path
        return saved

    def drop(self, saved: DataFrame) -> None:
        path = self._paths.pop(id(saved), None)
        if path is None:
            return
        jvm = self.spark.sparkContext._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
