"""2-bit k-mer codes of a sequence, computed with NumPy inside a task.

A, C, G, T are 0-3 with the first base most significant; k <= 31 fits a
signed 64-bit integer. Windows holding any other character are skipped.
Used by `mapInPandas` bodies that explode tiles and reads into k-mers: the
arithmetic over a whole sequence is a few array operations instead of one
string conversion per k-mer.
"""

from __future__ import annotations

import numpy as np

_DIGIT = np.full(256, 4, dtype=np.int64)
for _i, _c in enumerate("ACGT"):
    _DIGIT[ord(_c)] = _i


def kmer_codes(seq: str, k: int):
    """(positions, forward codes, reverse-complement codes) of every ACGT-only k-mer."""
    n = len(seq)
    if n < k:
        empty = np.zeros(0, dtype=np.int64)
        return empty, empty, empty
    d = _DIGIT[np.frombuffer(seq.encode("ascii", "replace"), dtype=np.uint8)]
    bad = (d == 4).astype(np.int64)
    csum = np.concatenate([[0], np.cumsum(bad)])
    ok = (csum[k:] - csum[:-k]) == 0
    dd = np.where(d == 4, 0, d)
    win = np.lib.stride_tricks.sliding_window_view(dd, k)
    powers = 4 ** np.arange(k - 1, -1, -1, dtype=np.int64)
    fwd = win @ powers
    rc = (3 - win) @ powers[::-1]
    pos = np.nonzero(ok)[0]
    return pos.astype(np.int64), fwd[ok], rc[ok]
