"""More seeds for reads whose longest matches hide other places they may come from.

A supermaximal match (SMEM) is found at few places, but a slightly shorter part of it may occur at more.
How often any part of a read occurs follows from the read's maximal matches: a part occurs once for each
match that contains it. So no further search of the genome is needed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .seeds import DEFAULT_K

READ = ["file", "rec_no"]
SEED_SCHEMA = "file string, rec_no long, qb int, qe int, occ long, source string"


def counts_within(intervals: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """(starts, ends): occurrences of each part [start, end), from rows (qb, qe, occurrences) of maximal matches."""
    begin = (intervals[:, 0][:, None] <= starts[None]).astype(np.int64)
    reach = (intervals[:, 1][:, None] >= ends[None]).astype(np.int64)
    return (begin * intervals[:, 2][:, None]).T @ reach


def inner_seeds(intervals: np.ndarray, middle: int, least: int) -> list[tuple[int, int, int]]:
    """The longest parts around `middle` that occur at least `least` times, none inside another."""
    around = intervals[(intervals[:, 0] <= middle) & (intervals[:, 1] > middle)]
    if around[:, 2].sum() < least:
        return []
    starts, ends = np.unique(around[:, 0]), np.unique(around[:, 1])
    counts, found, reached = counts_within(around, starts, ends), [], 0
    for i, start in enumerate(starts):
        often = np.flatnonzero(counts[i] >= least)
        if len(often) and ends[often[-1]] > reached:
            reached = int(ends[often[-1]])
            found.append((int(start), reached, int(counts[i, often[-1]])))
    return found


def stepping_seeds(intervals: np.ndarray, length: int, most: int) -> list[tuple[int, int, int]]:
    """Walk along the read: from each start the shortest part of at least `length` bases that occurs at most
    `most` times, then on from its end."""
    found, at, last = [], 0, int(intervals[:, 1].max())
    while at + length <= last:
        over = intervals[intervals[:, 0] <= at]
        ends = np.arange(at + length, last + 1)
        counts = (over[:, 1][:, None] >= ends[None]).T @ over[:, 2] if len(over) else np.zeros(len(ends), np.int64)
        good = np.flatnonzero((counts > 0) & (counts <= most))
        if len(good):
            found.append((at, int(ends[good[0]]), int(counts[good[0]])))
        at = int(ends[good[0]]) if len(good) else at + 1
    return found


def reseed_smems(matches: DataFrame, smems: DataFrame, min_len: int = DEFAULT_K, split_len: int = 28, split_occ: int = 10, step_occ: int = 19) -> DataFrame:
    """Seeds beside the SMEMs: file, rec_no, qb, qe, occ, source.

    source "inner": the longest parts around the middle of an SMEM of at least split_len bases and at most
    split_occ places that occur more often than it does. source "step": parts of min_len + 1 bases or more
    with at most step_occ places, one after the other along the read. matches has all maximal matches of at
    least min_len bases; parts that are SMEMs themselves are left out.
    """
    intervals = (matches.groupBy(*READ, "qb", "qe").agg(F.count(F.lit(1)).alias("n")).groupBy(*READ)
                 .agg(F.collect_list(F.array(F.col("qb").cast("long"), F.col("qe").cast("long"), "n")).alias("intervals")))
    own = smems.groupBy(*READ).agg(F.collect_list(F.array(F.col("qb").cast("long"), F.col("qe").cast("long"), F.col("occ").cast("long"))).alias("smems"))

    def run(batches):
        for rows in batches:
            out = []
            for row in rows.itertuples(index=False):
                spans, longest = np.stack(row.intervals), [tuple(s) for s in np.stack(row.smems).tolist()]
                seeds = {s: "step" for s in stepping_seeds(spans, min_len + 1, step_occ)}
                for qb, qe, occ in longest:
                    if qe - qb >= split_len and occ <= split_occ:
                        seeds |= {s: "inner" for s in inner_seeds(spans, (qb + qe) // 2, occ + 1)}
                out += [(row.file, row.rec_no, *s, source) for s, source in seeds.items() if s not in longest and s[1] - s[0] >= min_len]
            yield pd.DataFrame(out, columns=["file", "rec_no", "qb", "qe", "occ", "source"])

    return intervals.join(own, READ).mapInPandas(run, SEED_SCHEMA)


def seed_loci(seeds: DataFrame, matches: DataFrame, max_loci: int = 500) -> DataFrame:
    """Places (rid, rb, is_rev) of seeds with at most max_loci of them, shaped like maximal matches."""
    m = matches.select(*READ, F.col("qb").alias("_b"), F.col("qe").alias("_e"), "rid", "rb", "is_rev")
    inside = (F.col("_b") <= F.col("qb")) & (F.col("_e") >= F.col("qe"))
    rb = F.col("rb") + F.when(F.col("is_rev"), F.col("_e") - F.col("qe")).otherwise(F.col("qb") - F.col("_b"))
    return seeds.filter(F.col("occ") <= max_loci).join(m, READ).filter(inside).select(*READ, "qb", "qe", "occ", "rid", rb.alias("rb"), "is_rev")
