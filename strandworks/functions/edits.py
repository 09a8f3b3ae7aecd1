"""Edit distances of many reads to short stretches of genome at once.

`end_distances` runs Myers' bit-parallel search: 64 rows of the edit matrix are two machine words, and one
NumPy operation advances all pairs of a batch. `placements` picks the places a read lies at, and
`describe` writes the edits of one place.
"""

from __future__ import annotations

import numpy as np

from .dp import encode

FAR = 1 << 20


def _padded(texts: list[str], width: int) -> np.ndarray:
    """(texts, width): codes of the letters, 4 after a text's end."""
    return encode("".join(text.ljust(width, "N") for text in texts)).reshape(len(texts), width)


def end_distances(reads: list[str], texts: list[str]) -> np.ndarray:
    """(pairs, longest text + 1): least edits of the whole read against a stretch that ends at each place of the text.

    Letters other than A, C, G and T equal nothing.
    """
    n = np.array([len(r) for r in reads])
    size, blocks = len(reads), max(1, -(-int(n.max()) // 64))
    width = max(map(len, texts))
    letters = _padded(texts, width).T.astype(np.int64) * size + np.arange(size)  # places in `equal`
    codes = _padded(reads, blocks * 64)
    equal = np.zeros((blocks, 5, size), np.uint64)
    for letter in range(4):
        equal[:, letter] = np.packbits(codes == letter, axis=1, bitorder="little").view("<u8").T
    equal = equal.reshape(blocks, 5 * size)
    last = np.zeros((blocks, size), np.uint64)
    last[(n - 1) // 64, np.arange(size)] = np.uint64(1) << ((n - 1) % 64).astype(np.uint64)
    ending = last.any(axis=1)
    more, less = np.full((blocks, size), ~np.uint64(0)), np.zeros((blocks, size), np.uint64)
    one, top = np.uint64(1), np.uint64(63)
    score = n.astype(np.int32)
    out = np.empty((width + 1, size), np.int32)
    out[0] = score
    for at in range(width):
        up = down = np.zeros(size, np.uint64)
        for b in range(blocks):
            same, pv, mv = equal[b].take(letters[at]), more[b], less[b]
            xv = same | mv
            same = same | down
            xh = (((same & pv) + pv) ^ pv) | same
            ph, mh = mv | ~(xh | pv), pv & xh
            if ending[b]:
                score = score + ((ph & last[b]) != 0) - ((mh & last[b]) != 0)
            ph_out, mh_out = ph >> top, mh >> top
            ph, mh = (ph << one) | up, (mh << one) | down
            more[b], less[b] = mh | ~(xv | ph), ph & xv
            up, down = ph_out, mh_out
        out[at + 1] = score
    return out.T


def placements(read: str, text: str, distances: np.ndarray, budget: int) -> list[tuple[int, int, bool]]:
    """(end, edits, gapped) of each place in the text where the read fits with at most `budget` edits.

    Of ends within `budget` bases of each other, those with the fewest edits stay: all that need no gap, else
    the first one.
    """
    ends = np.flatnonzero(distances[:len(text) + 1] <= budget)
    costs = dict(zip(ends.tolist(), distances[ends].tolist()))

    def plain(end: int) -> bool:
        return end >= len(read) and len(_differing(read, text, end - len(read))) == costs[end]

    found = []
    for end, edits in costs.items():
        near = [(at, e) for at, e in costs.items() if e <= edits and at != end and abs(at - end) <= budget]
        if any(e < edits for _, e in near):
            continue
        gapped = not plain(end)
        if not gapped or not any(at < end or plain(at) for at, _ in near):
            found.append((end, edits, gapped))
    return found


def _differing(read: str, text: str, start: int) -> list[int]:
    """Places of the read whose letters differ from the text from `start` on, or aren't A, C, G or T."""
    return [i for i, (own, other) in enumerate(zip(read, text[start:start + len(read)])) if own != other or own not in "ACGT"]


def describe(read: str, text: str, end: int, edits: int, gapped: bool) -> tuple[int, str, str, int, int]:
    """(start, CIGAR, MD, mismatches, gaps) of a read that fits the text up to `end` with so many edits."""
    if not gapped:
        start, md, before = end - len(read), "", 0
        differing = _differing(read, text, start)
        for q in differing:
            md += f"{q - before}{text[start + q]}"
            before = q + 1
        return start, f"{len(read)}M", f"{md}{len(read) - before}", len(differing), 0
    start, ops = _path(read, text, end, edits)
    cigar, md, same, at, q, mismatches, before = [], "", 0, start, 0, 0, ""
    for op in ops:
        if op == before:
            cigar[-1][0] += 1
        else:
            cigar.append([1, op])
        if op == "D":
            md += ("" if before == "D" else f"{same}^") + text[at]
            same = 0
        elif op == "M" and (read[q] != text[at] or read[q] not in "ACGT"):
            md += f"{same}{text[at]}"
            same, mismatches = 0, mismatches + 1
        elif op == "M":
            same += 1
        at += op != "I"
        q += op != "D"
        before = op
    return start, "".join(f"{n}{op}" for n, op in cigar), f"{md}{same}", mismatches, sum(op != "M" for _, op in cigar)


def _path(read: str, text: str, end: int, edits: int) -> tuple[int, str]:
    """Start and operations of the best way back from `end`, in a band as wide as its edits allow."""
    n, shift = len(read), end - len(read)
    cost = {(0, j): 0 for j in range(-edits, edits + 1)}
    for i in range(1, n + 1):
        for j in range(-edits, edits + 1):  # the genome place after i bases is shift + i + j
            at = shift + i + j
            fits = 0 < at <= len(text)
            same = fits and read[i - 1] == text[at - 1] and read[i - 1] in "ACGT"
            cost[i, j] = min(cost.get((i - 1, j), FAR) + (not same) if fits else FAR, cost.get((i - 1, j + 1), FAR) + 1 if at >= 0 else FAR,
                             cost.get((i, j - 1), FAR) + 1 if fits else FAR)
    i, j, ops = n, 0, []
    while i:
        at = shift + i + j
        same = 0 < at <= len(text) and read[i - 1] == text[at - 1] and read[i - 1] in "ACGT"
        if 0 < at <= len(text) and cost[i, j] == cost.get((i - 1, j), FAR) + (not same):
            ops.append("M")
            i -= 1
        elif cost[i, j] == cost.get((i - 1, j + 1), FAR) + 1:
            ops.append("I")
            i, j = i - 1, j + 1
        else:
            ops.append("D")
            j -= 1
    return shift + j, "".join(reversed(ops))
