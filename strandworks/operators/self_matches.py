"""How repetitive a genome is at each base, from a distributed suffix array.

Every genome position starts two texts, one on each strand. The first `CAP` bases of all of them are
sorted over the cluster; what a text shares with its neighbours in that order is the longest match it has
anywhere. Equal texts are sorted by a hash of their place as well, so that a repeat with very many copies
is spread over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dp import encode
from ..session import scratch_path, task_slots
from ..sources.fasta import TILE_WIDTH

#: Matches are measured up to this length; three bases make a byte.
CAP = 255
PLACES = np.array([25, 5, 1])
#: Bases in each byte: 0 stands for the end of a text, 1 to 4 for A, C, G and T.
BASES_IN = np.array([[b // 25 > 0, b // 5 % 5 > 0, b % 5 > 0] for b in range(125)]).sum(axis=1)


def _packed(digits: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The CAP digits from each start, up to the first 0, three to a byte."""
    padded = np.concatenate((digits, np.zeros(CAP, np.uint8)))
    texts = np.lib.stride_tricks.sliding_window_view(padded, CAP)[starts]
    texts = texts * np.logical_and.accumulate(texts > 0, axis=1)
    return (texts.reshape(len(starts), CAP // 3, 3) @ PLACES).astype(np.uint8)


def _binary(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def genome_texts(tiles: DataFrame) -> DataFrame:
    """(rid, pos, forward, text) for both strands at every A, C, G or T of the genome."""
    t = tiles.select(F.col("rid").cast("int").alias("rid"), "tile", F.col("start").cast("long").alias("start"), "seq")
    before = t.select("rid", (F.col("tile") + 1).alias("tile"), F.substring("seq", -CAP, CAP).alias("before"))
    after = t.select("rid", (F.col("tile") - 1).alias("tile"), F.substring("seq", 1, CAP).alias("after"))
    rows = t.join(before, ["rid", "tile"], "left").join(after, ["rid", "tile"], "left").repartition(task_slots(tiles.sparkSession), "rid", "tile")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rid, start, seq, left, right in zip(*(c.to_pylist() for c in batch.columns)):
                left = left or ""
                digits = (encode(left + seq + (right or "")) + 1) % 5
                own = len(left) + np.flatnonzero(digits[len(left):len(left) + len(seq)])
                other = np.where(digits > 0, 5 - digits, 0)[::-1].astype(np.uint8)
                for forward, text, at in ((True, digits.astype(np.uint8), own), (False, other, len(digits) - 1 - own)):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), rid, np.int32)), pa.array(start + own - len(left)), pa.array(np.full(len(own), forward)), _binary(_packed(text, at))],
                                                     ["rid", "pos", "forward", "text"])

    return rows.select("rid", "start", "seq", "before", "after").mapInArrow(run, "rid int, pos long, forward boolean, text binary")


def shared_length(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Bases that packed texts have in common from their start."""
    differ = a != b
    at = np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1] - 1)
    rows = np.arange(len(a))
    x, y = a[rows, at].astype(int), b[rows, at].astype(int)
    same = at * 3 + (x // 25 == y // 25) * (1 + (x // 5 == y // 5) * (1 + (x == y)))
    return np.minimum(same, np.minimum(BASES_IN[a].sum(axis=1), BASES_IN[b].sum(axis=1)))


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted texts -> (rid, pos, n, part, edge): the length a text shares with a neighbour.

    A forward text has one row for each neighbour; the first and last text of a partition come with the
    text itself in `edge`.
    """
    names, part, last = ["rid", "pos", "forward", "n", "part", "edge"], TaskContext.get().partitionId(), None

    def edge(row: tuple) -> pa.RecordBatch:
        rid, pos, forward, text = row
        return pa.RecordBatch.from_arrays([pa.array([rid], pa.int32()), pa.array([pos], pa.int64()), pa.array([forward]), pa.array([0], pa.int32()), pa.array([part], pa.int32()), _binary(text[None])], names)

    for batch in batches:
        if not batch.num_rows:
            continue
        rid, pos, forward = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        text = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8).reshape(len(rid), CAP // 3)
        if last is None:
            yield edge((rid[0], pos[0], forward[0], text[0]))
        else:
            rid, pos, forward, text = (np.concatenate(([a], b)) for a, b in zip(last, (rid, pos, forward, text)))
        n = shared_length(text[:-1], text[1:])
        best = np.maximum(np.append(n, 0), np.insert(n, 0, 0))[forward]
        yield pa.RecordBatch.from_arrays([pa.array(rid[forward]), pa.array(pos[forward]), pa.array(forward[forward]), pa.array(best.astype(np.int32)),
                                          pa.nulls(len(best), pa.int32()), pa.nulls(len(best), pa.binary())], names)
        last = rid[-1], pos[-1], forward[-1], text[-1]
    if last is not None:
        yield edge(last)


def longest_matches(tiles: DataFrame) -> DataFrame:
    """(rid, pos, n): the longest text from each A, C, G or T that occurs elsewhere or on the other strand, up to CAP.

    A position may have several rows, of which the largest n counts.
    """
    spark = tiles.sparkSession
    order = ["text", F.xxhash64("rid", "pos", "forward")]
    texts = genome_texts(tiles).repartitionByRange(task_slots(spark), *order).sortWithinPartitions(*order)
    path = scratch_path(spark, "shared-lengths")
    schema = "rid int, pos long, forward boolean, n int, part int, edge binary"
    texts.mapInArrow(_neighbours, schema).write.parquet(path)
    found = spark.read.schema(schema).parquet(path)
    edges: dict[int, list] = {}  # two texts of each partition
    for r in found.filter("edge is not null").select("part", "rid", "pos", "forward", "edge").collect():
        edges.setdefault(r.part, []).append(r)
    text = lambda r: np.frombuffer(r.edge, np.uint8)[None]
    ends = [(min(rows, key=_order), max(rows, key=_order)) for _, rows in sorted(edges.items())]
    met = [(r.rid, r.pos, int(shared_length(text(a), text(b))[0])) for (_, a), (b, _) in zip(ends, ends[1:]) for r in (a, b) if r.forward]
    return found.filter("edge is null").select("rid", "pos", "n").union(spark.createDataFrame(met, "rid int, pos long, n int"))


def _order(row) -> bytes:
    return bytes(row.edge)


def genome_self_match_lengths(tiles: DataFrame) -> DataFrame:
    """(len, n_bases): for each genome base the longest text through it that occurs at least twice, on either
    strand, up to CAP. Other letters than A, C, G and T match nothing."""
    best = longest_matches(tiles).filter("n > 0")
    first, last = F.floor(F.col("pos") / TILE_WIDTH), F.floor((F.col("pos") + F.col("n") - 1) / TILE_WIDTH)
    best = best.select("rid", "pos", "n", F.explode(F.sequence(first, last)).alias("tile"))

    def cover(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        start = key[1] * TILE_WIDTH - CAP
        longest = np.zeros(TILE_WIDTH + 2 * CAP, np.int64)
        np.maximum.at(longest, rows["pos"].to_numpy() - start, rows["n"].to_numpy())
        through = longest.copy()
        for shift in range(1, CAP):
            np.maximum(through[shift:], np.where(longest > shift, longest, 0)[:-shift], out=through[shift:])
        n = np.bincount(through[CAP:CAP + TILE_WIDTH])
        return pd.DataFrame({"len": np.flatnonzero(n[1:]) + 1, "n_bases": n[1:][n[1:] > 0]})

    some = best.groupBy("rid", "tile").applyInPandas(cover, "len int, n_bases long")
    none = some.select(F.lit(0).alias("len"), (-F.col("n_bases")).alias("n_bases")).union(tiles.select(F.lit(0), F.length("seq").cast("long")))
    return some.union(none).groupBy("len").agg(F.sum("n_bases").alias("n_bases")).filter("n_bases > 0")
