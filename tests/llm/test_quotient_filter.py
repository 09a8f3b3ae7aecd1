"""Quotient filters give back every number with its exact count."""

from collections import Counter

import numpy as np
import pytest

from strandworks.llm import quotient_filter as qf


@pytest.mark.parametrize("bits,shard_bits,n", [(32, 4, 5_000), (40, 0, 1), (64, 6, 3_000), (36, 18, 800), (32, 3, 0)])
def test_merged_filters_equal_plain_counts(bits, shard_bits, n):
    rng = np.random.default_rng(n)
    numbers = rng.integers(0, 2**min(bits, 63), (max(n // 4, 1), 2), dtype=np.uint64)
    want, filters = Counter(), {}
    for _ in range(3):
        drawn = numbers[np.minimum(rng.geometric(0.01, n), len(numbers)) - 1]
        want.update(map(tuple, drawn.tolist()))
        left, right, counts = qf.count(*qf.permute(drawn[:, 0], drawn[:, 1], bits))
        shards = left >> np.uint64(bits - shard_bits) if shard_bits else np.zeros(len(left), np.uint64)
        for shard in np.unique(shards).tolist():
            own = shards == shard
            filters.setdefault(shard, []).append(qf.pack(left[own], right[own], counts[own], bits, shard_bits))
    got = Counter()
    for shard, parts in filters.items():
        left, right, counts = qf.merge(parts, shard, bits, shard_bits)
        left, right = qf.restore(left, right, bits)
        got.update(dict(zip(zip(left.tolist(), right.tolist()), counts.tolist())))
    assert got == want and (n < 1000 or max(want.values()) > 0)


def test_large_counts_and_space():
    left, right = np.arange(100_000, dtype=np.uint64), np.zeros(100_000, np.uint64)
    counts = np.where(left == 7, 10**12, 1)
    left, right, counts = qf.count(*qf.permute(left, right, 32), counts)
    data = qf.pack(left, right, counts, 32, 0)
    assert len(data) < 100_000 * 10  # 16 bits of each number are only in the lengths of runs
    again = qf.unpack(data, 0, 32, 0)
    assert all((a == b).all() for a, b in zip(again, (left, right, counts))) and counts.max() == 10**12
