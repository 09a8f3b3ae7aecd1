"""Near-duplicate documents by SimHash fingerprints, found with anchor points.

A fingerprint has 64 bits. The anchors are the words of a covering code: the perfect Hamming code
on the lower 63 bits, with the top bit free. Its covering radius is 1. Two fingerprints that differ
in at most t bits have a word half-way between them; the anchor nearest to that word is within
1 + ceil(t / 2) bits of both. So each fingerprint goes to every anchor within that reach, and only
fingerprints at the same anchor are compared (Afrati et al., "Anchor-Points Algorithms for Hamming
and Edit Distance", which sharpens the earlier reach of radius plus threshold to this one).
An anchor can gather no more distinct fingerprints than there are words within reach (2,081 for
t = 2), however many documents are alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandworks.llm.components import connected_components
from strandworks.llm.tables import Workspace

BITS = 64
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit integer.

    Words are separated by ASCII white space, A-Z count as a-z, repeated shingles count each time.
    A text with fewer words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1].tolist(), ends[width - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, len(starts), HASHES_AT_ONCE):
        hashes = np.array([digest(joined[s:e], seed) for s, e in zip(starts[at:at + HASHES_AT_ONCE], ends[at:at + HASHES_AT_ONCE])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fp) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fp long")


def syndrome(word: int) -> int:
    """0 for the words of the code, else the position (from 1) of the bit to flip to reach one."""
    out = 0
    for i in range(1, BITS):
        if word >> (i - 1) & 1:
            out ^= i
    return out


def anchor_masks(reach: int) -> list[tuple[int, int]]:
    """(syndrome, mask): a fingerprint with that syndrome becomes an anchor when XORed with the mask."""
    signed = lambda x: x - (1 << BITS) if x >> (BITS - 1) else x
    flips = (sum(1 << i for i in bits) for n in range(reach + 1) for bits in combinations(range(BITS), n))
    return [(syndrome(mask), signed(mask)) for mask in flips]


def syndrome_column(fp: F.Column) -> F.Column:
    """The same as `syndrome`, as a column: each of its six bits is a parity of some bits of fp."""
    total = F.lit(0)
    for b in range(6):
        mask = sum(1 << (i - 1) for i in range(1, BITS) if i >> b & 1)
        total = total + (F.bit_count(fp.bitwiseAND(F.lit(mask))) % 2) * (1 << b)
    return total


def similar_groups(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links between representatives of fingerprints that differ in at most max_distance bits.

    prints holds (fp, rep) with distinct fp. Each anchor's group is compared in one step and gives
    the links of a spanning forest: as many rows as members, never all pairs.
    """
    masks = prints.sparkSession.createDataFrame(anchor_masks(1 + -(-max_distance // 2)), "syndrome int, mask long")
    placed = prints.withColumn("syndrome", syndrome_column(F.col("fp"))).join(F.broadcast(masks), "syndrome")
    groups = (placed.groupBy(F.col("fp").bitwiseXOR(F.col("mask")).alias("anchor"))
              .agg(F.collect_list("fp").alias("fps"), F.collect_list("rep").alias("reps")).where(F.size("fps") > 1))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for fps, reps in zip(batch.column(0), batch.column(1)):
                fps, reps = fps.values.to_numpy(), reps.values.to_numpy()
                group = lowest_labels(np.bitwise_count(np.bitwise_xor.outer(fps, fps).view(np.uint64)) <= max_distance, reps)
                left.append(reps[reps != group])
                right.append(group[reps != group])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])

    return groups.select("fps", "reps").mapInArrow(compare, "a long, b long")


def lowest_labels(near: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Smallest label that each row of a symmetric adjacency matrix reaches."""
    top = np.iinfo(np.int64).max
    while True:
        lower = np.where(near, labels, top).min(axis=1)
        if (lower == labels).all():
            return labels
        labels = lower


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Group near-duplicate documents: (doc_id, fingerprint, component_id), one row per input row.

    docs needs doc_id and text; other columns are ignored. component_id is the smallest doc_id that
    links of at most max_distance differing bits reach. Texts that are null, empty or without words
    share fingerprint 0 and are linked like any other. Rows without doc_id get the component of
    their fingerprint. An empty table gives no rows.
    """
    space = Workspace(docs.sparkSession)
    prints = space.save(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("rep"))
    links = similar_groups(distinct.where("rep is not null"), max_distance)
    members = connected_components(links, "a", "b")
    groups = (distinct.join(members, F.col("rep") == F.col("node"), "left")
              .select("fp", F.coalesce("component", "rep").alias("component_id")))
    return (prints.join(groups, "fp", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One document of each group, that with the smallest doc_id, with all its columns.

    Rows that share a doc_id stay or go together; rows without doc_id stay.
    """
    more = simhash_groups(docs, shingle_words, max_distance).where("doc_id > component_id").select(F.col("doc_id").alias("_more"))
    more = Workspace(docs.sparkSession).save(more, "near-duplicates")
    return docs.join(more, docs["doc_id"] == more["_more"], "left_anti")
