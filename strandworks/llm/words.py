"""Words of many texts at once, as NumPy arrays over one byte buffer."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BLOCK = 1 << 16


def by_size(batches: Iterator[pa.RecordBatch], column: int, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a text column holds at most `limit` bytes, or one text, in each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < len(sizes):
            done = int(total[start - 1]) if start else 0
            end = max(start + 1, int(np.searchsorted(total, done + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end
    pa.default_memory_pool().release_unused()  # the worker lives on for other tasks


def _powers(base: int, n: int) -> np.ndarray:
    out = np.empty(n, np.uint64)
    out[0] = 1
    np.multiply.accumulate(np.full(n - 1, base, np.uint64), out=out[1:])
    return out


POWERS, INVERSES = _powers(BASE, BLOCK), _powers(pow(BASE, -1, 1 << 64), BLOCK)
BLOCK_POWER = int(pow(BASE, BLOCK, 1 << 64))

#: Bytes of words: digits, letters (A-Z as a-z) and all bytes of characters beyond ASCII.
FOLD = np.zeros(256, np.uint8)
for _first, _last, _to in ((0x30, 0x39, 0x30), (0x61, 0x7A, 0x61), (0x41, 0x5A, 0x61), (0x80, 0xFF, 0x80)):
    FOLD[_first:_last + 1] = np.arange(_to, _to + _last - _first + 1)


class Words:
    """The words of a list of texts (null: none), with a 64-bit hash each.

    text: index of the text that holds the word; hash: polynomial hash of the folded bytes;
    counts: words of each text; folded: all texts' bytes as in FOLD, where a word is starts to ends.
    """

    def __init__(self, texts: list[str | None]):
        data = [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]
        buffer = FOLD[np.frombuffer(b"\n".join([*data, b""]) or b"\n", np.uint8)]
        inside = np.concatenate(([False], buffer != 0, [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        text_ends = np.cumsum(np.fromiter(map(len, data), np.int64, len(data)) + 1)
        self.text = np.searchsorted(text_ends, self.starts, side="right")
        self.counts = np.bincount(self.text, minlength=len(texts))
        self.hash = self._hashes(buffer)
        self.folded = buffer

    def _hashes(self, buffer: np.ndarray) -> np.ndarray:
        """Sum of byte * BASE**(place in the word), from running sums over blocks of the buffer."""
        sums = np.zeros(len(buffer) + 1, np.uint64)
        for at in range(0, len(buffer), BLOCK):
            part = buffer[at:at + BLOCK]
            np.cumsum(part * POWERS[: len(part)], out=sums[at + 1:at + 1 + len(part)])
        first, last = self.starts // BLOCK, (self.ends - 1) // BLOCK
        shift = INVERSES[self.starts % BLOCK]
        before = np.where(self.starts % BLOCK == 0, np.uint64(0), sums[self.starts])
        out = (sums[self.ends] - before) * shift
        for i in np.flatnonzero(first != last):  # words across a block's edge
            total, power = int(sums[(first[i] + 1) * BLOCK]) - int(before[i]), BLOCK_POWER
            for block in range(int(first[i]) + 1, int(last[i]) + 1):
                total += power * int(sums[min((block + 1) * BLOCK, int(self.ends[i]))])
                power = power * BLOCK_POWER % 2**64
            out[i] = total * int(shift[i]) % 2**64
        return out
