"""Counting quotient filters: exact counts of numbers of up to 128 bits in little space.

A number is two halves of `bits` bits each. An invertible permutation spreads the numbers evenly; the
first bits of a permuted one, its quotient, are kept only as how many numbers share them, and all other
bits, its remainder, in full. So nothing is lost: every number can be read back, and filters of different
parts of the data merge like sorted lists.
"""

from __future__ import annotations

import numpy as np

#: One for each step of the permutation; odd 64-bit numbers.
KEYS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)


def _step(half: np.ndarray, key: int, bits: int) -> np.ndarray:
    x = (half + np.uint64(key)) * np.uint64(key)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(KEYS[0])
    return x >> np.uint64(64 - bits)


def permute(left: np.ndarray, right: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    for key in KEYS:
        left, right = right, left ^ _step(right, key, bits)
    return left, right


def restore(left: np.ndarray, right: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    for key in reversed(KEYS):
        left, right = right ^ _step(left, key, bits), left
    return left, right


def count(left: np.ndarray, right: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort permuted numbers and add up the counts (else 1) of equal ones."""
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    first = np.ones(len(order), bool)
    first[1:] = (left[1:] != left[:-1]) | (right[1:] != right[:-1])
    first = np.flatnonzero(first)
    if counts is None:
        total = np.diff(np.append(first, len(order)))
    else:
        total = np.add.reduceat(counts[order], first) if len(first) else counts[:0]
    return left[first], right[first], total.astype(np.int64)


def _narrow(values: np.ndarray, bits: int) -> bytes:
    """The lower bits of each value, in whole bytes."""
    width = (bits + 7) // 8
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()


def _wide(data: bytes, n: int, bits: int) -> np.ndarray:
    out = np.zeros((n, 8), np.uint8)
    width = (bits + 7) // 8
    out[:, :width] = np.frombuffer(data, np.uint8, n * width).reshape(n, width)
    return out.view("<u8").ravel()


def pack(left: np.ndarray, right: np.ndarray, counts: np.ndarray, bits: int, shard_bits: int) -> bytes:
    """A filter of sorted permuted numbers that agree in their first shard_bits bits.

    Holds the number of entries, of quotient bits, of counts over 254, and of bytes that the entries of a
    quotient need; the entries of each quotient, the remainders' halves, a byte for each count, and the
    large counts in full.
    """
    n = len(left)
    q = min(max(n.bit_length() - 1, 0), bits - shard_bits)
    rest = bits - shard_bits - q
    quotient = (left >> np.uint64(rest)) & np.uint64(2**q - 1)
    large = counts[counts > 254]
    runs = np.bincount(quotient.astype(np.int64), minlength=2**q)
    width = (int(runs.max()).bit_length() + 7) // 8
    head = np.array([n, q, len(large), width], "<u4").tobytes()
    return b"".join([head, _narrow(runs, 8 * width), _narrow(left & np.uint64(2**rest - 1), rest), _narrow(right, bits),
                     np.minimum(counts, 255).astype(np.uint8).tobytes(), large.astype("<i8").tobytes()])


def unpack(data: bytes, shard: int, bits: int, shard_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted permuted numbers of a filter, and their counts."""
    n, q, n_large, width = (int(x) for x in np.frombuffer(data, "<u4", 4))
    rest, at = bits - shard_bits - q, 16
    runs = _wide(data[at:], 2**q, 8 * width).astype(np.int64)
    at += width * 2**q
    left = _wide(data[at:at + n * ((rest + 7) // 8)], n, rest)
    at += n * ((rest + 7) // 8)
    right = _wide(data[at:at + n * ((bits + 7) // 8)], n, bits)
    at += n * ((bits + 7) // 8)
    counts = np.frombuffer(data, np.uint8, n, at).astype(np.int64)
    counts[counts == 255] = np.frombuffer(data, "<i8", n_large, at + n)
    top = np.repeat(np.arange(2**q, dtype=np.uint64), runs) + np.uint64(shard << q)
    return (top << np.uint64(rest)) | left, right, counts


def merge(filters: list[bytes], shard: int, bits: int, shard_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add up filters of one shard."""
    parts = [unpack(data, shard, bits, shard_bits) for data in filters]
    return count(*(np.concatenate(p) for p in zip(*parts)))
