"""Ordered scans that stay distributed.

A window partitioned by a file or a sample would put a whole file (or the
sample that recurs in every run) into one task. These helpers compute the
same results in two levels: a small per-bin table (one row per few thousand
rows) carries the prefix across bins, and windows run only inside bins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

BIN = 4096


def prefix_sum(df: DataFrame, part: list[str], order: str, value: str, out: str,
               inclusive: bool = False, bin_size: int = BIN) -> DataFrame:
    """Sum of `value` over earlier rows (by numeric `order`) within `part`.

    Exclusive by default. `order` must be unique within `part`.
    """
    b = df.withColumn("_bin", F.floor(F.col(order) / bin_size))
    bins = b.groupBy(*part, "_bin").agg(F.sum(value).alias("_bs"))
    bins = bins.withColumn("_boff", F.coalesce(F.sum("_bs").over(
        Window.partitionBy(*part).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    frame = (Window.partitionBy(*part, "_bin").orderBy(order)
             .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    return (b.join(bins.select(*part, "_bin", "_boff"), [*part, "_bin"])
            .withColumn(out, F.col("_boff") + F.coalesce(F.sum(value).over(frame), F.lit(0)))
            .drop("_bin", "_boff"))


def dense_index(df: DataFrame, part: list[str], order: str, out: str = "idx",
                bin_size: int = BIN) -> DataFrame:
    """0-based position of each row within `part` when sorted by numeric `order`."""
    return prefix_sum(df.withColumn("_one", F.lit(1)), part, order, "_one", out, bin_size=bin_size).drop("_one")


def global_index(df: DataFrame, order_cols: list, n_partitions: int, out: str = "idx",
                 total_out: str | None = None) -> DataFrame:
    """0-based dense rank over the whole table in `order_cols` order.

    A range shuffle sorts the rows; each partition numbers its rows, and the
    sizes of earlier partitions (a table with one row per partition) give
    the offset. The numbered rows are checkpointed first, so the sizes and
    the rows come from one and the same partitioning even if a task is
    recomputed. Ties must not matter to the caller.
    """
    ranged = df.repartitionByRange(n_partitions, *order_cols).sortWithinPartitions(*order_cols)
    # The id holds the partition in its upper 31 bits and the place there in the lower 33.
    numbered = ranged.withColumn("_id", F.monotonically_increasing_id())
    local = cut_lineage(numbered.withColumn("_pid", F.shiftright("_id", 33))
                        .withColumn("_lr", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))).drop("_id"))
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offs = (sizes.withColumn("_off", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_total", F.sum("_n").over(Window.partitionBy())))
    res = (local.join(F.broadcast(offs.select("_pid", "_off", "_total")), "_pid")
           .withColumn(out, (F.col("_off") + F.col("_lr")).cast("long")))
    if total_out:
        res = res.withColumnRenamed("_total", total_out)
    return res.drop("_pid", "_lr", "_off", "_total")
