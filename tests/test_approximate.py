"""Approximate answers stay inside their stated error bounds against exact counts."""

import os

from pyspark.sql import functions as F

from strandworks.operators import pairing as P
from strandworks.operators.seeds import approx_distinct_kmers, genome_kmers
from strandworks.plans.inputs import Inputs


def test_distinct_kmers_within_three_percent(spark, data_root):
    inp = Inputs(spark, os.path.join(data_root, "sf0.01"))
    g = inp.genome
    est = {r.file: r.estimate for r in approx_distinct_kmers(g.tiles, g.contigs).collect()}
    files = g.contigs.select("rid", "file")
    exact = {r.file: r.n for r in genome_kmers(g.tiles, 19, with_neighbours=False).join(files, "rid")
             .groupBy("file").agg(F.countDistinct("kmer").alias("n")).collect()}
    assert set(est) == set(exact)
    for f, n in exact.items():
        assert abs(est[f] - n) <= 0.03 * n


def test_insert_deciles_within_one_percent_rank(spark, data_root):
    inp = Inputs(spark, os.path.join(data_root, "sf0.01"))
    d = P.insert_distances(inp.sam).filter(F.col("orientation") == "FR").cache()
    got = P.approx_insert_quantiles(inp.sam).collect()
    values = {}
    for r in d.collect():
        values.setdefault(r.read_group, []).append(r.dist)
    assert {r.read_group for r in got} == set(values)
    for r in got:
        v = sorted(values[r.read_group])
        n = len(v)
        target = r.q * n / 10
        ranks = [i for i, x in enumerate(v) if x == r.value]
        assert ranks, "value must be one of the group's distances"
        assert min(abs(i - target) for i in ranks + [ranks[-1] + 1]) <= 0.01 * n + 1
