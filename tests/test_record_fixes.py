"""Rows without a read group, names with separators, and files that arrive late."""

from strandworks.operators import alignments, pairing
from pyspark.sql import functions as F


def test_insert_sizes_without_a_read_group(spark):
    dists = spark.createDataFrame([(g, "FR", 200 + i) for g in (None, "a") for i in range(40)], "read_group string, orientation string, dist int")
    got = {r.read_group: r for r in pairing.insert_size_stats_from(dists).collect()}
    assert set(got) == {None, "a"} and got[None].avg == got["a"].avg == 219.5 and got[None].std == got["a"].std
