"""Mates that overlap, merged into one read."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ..functions.dp import encode

MATCH, MISMATCH, AMBIGUOUS = 5, -4, -1
#: An overlap needs this score, and no other may reach this share of it.
LEAST_SCORE, RIVAL_SHARE = 50, 0.9
#: Most quality that mismatches in the overlap may have together.
MOST_CONFLICT = 70
COMPLEMENT = str.maketrans("ACGT", "TGCA")


@lru_cache(maxsize=64)
def _shifts(n1: int, n2: int) -> np.ndarray:
    """For each base of mate 1 and of mate 2, where mate 2 starts if they meet, plus n2 - 1."""
    return (np.arange(n1)[:, None] - np.arange(n2)[None, :] + n2 - 1).ravel()


def merge_pair(seq1: str, qual1: str, seq2: str, qual2: str) -> tuple[str | None, str | None, str]:
    """(sequence, qualities, status) of one pair; mate 2 is given as sequenced.

    All ways to lay the mates over each other without gaps are scored at once. The status is `merged`,
    `no_overlap`, `short_fragment` (a mate runs past the other's start), `ambiguous` (a rival overlap is
    nearly as good) or `conflict` (the mates disagree at good bases).
    """
    if not seq1 or not seq2 or len(seq1) != len(qual1 or "") or len(seq2) != len(qual2 or ""):
        return None, None, "no_overlap"
    seq2, qual2 = seq2.translate(COMPLEMENT)[::-1], qual2[::-1]
    a, b = encode(seq1), encode(seq2)
    p, q = (np.frombuffer(x.encode("latin-1"), np.uint8).astype(int) - 33 for x in (qual1, qual2))
    known = (a < 4)[:, None] & (b < 4)[None, :]
    points = np.where(known, np.where(a[:, None] == b[None, :], MATCH, MISMATCH), AMBIGUOUS)
    scores = np.bincount(_shifts(len(a), len(b)), weights=points.ravel())
    best = int(scores.argmax())
    if scores[best] < LEAST_SCORE:
        return None, None, "no_overlap"
    start = best - len(b) + 1
    if start < 0 or start + len(b) < len(a):
        return None, None, "short_fragment"
    if np.delete(scores, best).max(initial=0) >= RIVAL_SHARE * scores[best]:
        return None, None, "ambiguous"
    n = len(a) - start
    a2, b2, p2, q2 = a[start:], b[:n], p[start:], q[:n]
    differ = (a2 != b2) & (a2 < 4) & (b2 < 4)
    if np.minimum(p2, q2)[differ].sum() > MOST_CONFLICT:
        return None, None, "conflict"
    second = (a2 >= 4) | (differ & (q2 >= p2))
    quality = np.where(differ, abs(p2 - q2), np.where(a2 >= 4, q2, np.where(b2 >= 4, p2, np.maximum(p2, q2))))
    middle = "".join(y if s else x for x, y, s in zip(seq1[start:], seq2, second))
    return seq1[:start] + middle + seq2[n:], qual1[:start] + "".join(chr(x + 33) for x in quality) + qual2[n:], "merged"


def merge_overlapping_pairs(pairs: DataFrame) -> DataFrame:
    """One row per pair: the merged read (null unless status is `merged`) and the status."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            merged = [merge_pair(*row) for row in batch[["seq1", "qual1", "seq2", "qual2"]].itertuples(index=False)]
            yield batch[["run_id", "rec_no", "name"]].assign(**{
                name: [m[i] for m in merged] for i, name in enumerate(("seq", "qual", "status"))})

    return pairs.select("run_id", "rec_no", "name", "seq1", "qual1", "seq2", "qual2").mapInPandas(
        run, "run_id string, rec_no long, name string, seq string, qual string, status string")
