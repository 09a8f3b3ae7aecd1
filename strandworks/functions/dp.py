"""Banded affine-gap alignment of candidate (read, genome window) pairs, vectorised with NumPy.

This is the verify step of the aligner's similarity join: Spark finds and
ranks candidates; this kernel scores a batch of them at once. Rows of the
dynamic-programming matrix are computed for all candidates of a batch
together, in diagonal-band coordinates (column t means genome position
diag + i + t for read base i), so the cost per read base is a handful of
array operations over (candidates x band).

Two start modes run side by side: the read's first base anchored, or a
free local start. Combined with anchored or free ends, the best of four
alignments is taken after clipping penalties, as a local aligner with
end-to-end extension does.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NEG = -(10**7)
_CODE = np.full(256, 4, dtype=np.int8)
for _i, _c in enumerate("ACGT"):
    _CODE[ord(_c)] = _i
    _CODE[ord(_c.lower())] = _i
OUTSIDE = 5  # genome position outside the window


@dataclass(frozen=True)
class Scoring:
    match: int = 1
    mismatch: int = 4
    gap_open: int = 6
    gap_extend: int = 1
    clip: int = 5
    band: int = 100


def encode(s: str) -> np.ndarray:
    return _CODE[np.frombuffer(s.encode("ascii"), dtype=np.uint8)]


@dataclass
class Alignment:
    score: int
    qb: int        # first aligned read base (oriented read)
    qe: int        # one past the last aligned read base
    rb: int        # genome start (0-based, window coordinates added)
    re: int        # genome end, exclusive
    cigar: str
    nm: int
    md: str


#: Cells of one matrix row that are computed together, so that they stay in a core's cache, and bytes of all rows.
ROW_CELLS, MATRIX_BYTES = 40_000, 100_000_000


@dataclass
class Matrix:
    """Scores and choices of all cells, indexed by (read base, diagonal, candidate); scores has a row more in front."""

    scores: np.ndarray
    matched: np.ndarray    # a pair of bases is as good as any gap
    deleted: np.ndarray    # else a deletion is as good as an insertion
    ins_open: np.ndarray   # an insertion that ends here begins here
    del_open: np.ndarray
    local: np.ndarray      # the candidate may start anywhere in the read
    tops: np.ndarray       # best score of each read base


def _run(reads: np.ndarray, lens: np.ndarray, ref: np.ndarray, off: np.ndarray, sc: Scoring,
         local: np.ndarray) -> Matrix:
    """DP over a batch. reads: (B, n) codes; ref: (B, W) codes; off[b] = diag - window start.

    local[b] says whether row b may start anywhere in the read (else its
    first base is anchored). Candidates lie next to each other in memory, so
    a step to the next diagonal or read base is a plain slice of whole rows.
    """
    B, n = reads.shape
    w, o, e = sc.band, sc.gap_open, sc.gap_extend
    T, W = 2 * w + 1, ref.shape[1]
    short = n * max(sc.match, sc.mismatch, 1) + o + e * (T + 1) < 7_000
    kind, low = (np.int16, -16_000) if short else (np.int32, NEG)  # low is below any score that can be reached
    # bases[x, b] = window base at index off[b] - w + x (OUTSIDE beyond the window); read base i meets rows i to i + T.
    x = off[:, None] - w + np.arange(n + T)[None, :]
    bases = np.ascontiguousarray(np.where((x >= 0) & (x < W), np.take_along_axis(ref, np.clip(x, 0, W - 1), axis=1), OUTSIDE).T.astype(np.int8))
    own = np.ascontiguousarray(reads.T)
    within = lambda code: np.lib.stride_tricks.sliding_window_view((bases == code).any(axis=1), T).any(axis=1)
    outside, unclear = within(OUTSIDE), within(4)[:n] | ((own == 4) & (np.arange(n)[:, None] < lens)).any(axis=1)
    H = np.empty((n + 1, T + 1, B), dtype=kind)
    H[0] = 0  # any genome start is free
    H[1:, T] = low
    matched, deleted, ins_open, del_open = (np.ones((n, T, B), dtype=bool) for _ in range(4))
    tops = np.empty((n, B), dtype=kind)
    E = np.full((T + 1, B), low, dtype=kind)
    F = np.full((T, B), low, dtype=kind)
    opened, longer, ramped, reach = (np.empty((T, B), dtype=kind) for _ in range(4))
    floor = np.where(local, 0, low).astype(kind)
    ramp = (e * np.arange(T)).astype(kind)[:, None]
    cost, first, further, hit, miss = ramp[1:] + kind(o), kind(o + e), kind(e), kind(sc.match), kind(-sc.mismatch)
    for i in range(n):
        band, row = bases[i:i + T], H[i + 1, :T]
        diag = np.where(band == own[i], hit, miss)
        if unclear[i]:
            diag[(band == 4) | (own[i] == 4)] = -1
        diag += H[i, :T]
        # Insertion (read base against no genome base): from the read base before, one diagonal further.
        np.subtract(H[i, 1:], first, out=opened)
        np.subtract(E[1:], further, out=longer)
        np.greater_equal(opened, longer, out=ins_open[i])
        ins = np.maximum(opened, longer, out=E[:T])
        np.maximum(diag, ins, out=row)
        np.maximum(row, floor, out=row)
        if outside[i]:
            row[band == OUTSIDE] = low
        # Deletion (genome base against no read base) along the diagonals, by prefix max.
        np.add(row, ramp, out=ramped)
        reach[0] = ramped[0]
        if B < 64:
            np.maximum.accumulate(ramped, axis=0, out=reach)
        else:
            for t in range(1, T):
                np.maximum(reach[t - 1], ramped[t], out=reach[t])
        np.equal(ramped[:-1], reach[:-1], out=del_open[i, 1:])
        np.subtract(reach[:-1], cost, out=F[1:])
        np.greater_equal(F, ins, out=deleted[i])
        np.greater_equal(diag, np.maximum(F, ins, out=opened), out=matched[i])
        np.maximum(row, F, out=row)
        if outside[i]:
            row[band == OUTSIDE] = low
        np.max(row, axis=0, out=tops[i])
    tops[np.arange(n)[:, None] >= lens] = low
    return Matrix(H, matched, deleted, ins_open, del_open, local, tops)


def _traceback(m: Matrix, b, i, t, read, ref, off, w):
    """Walk back from cell (i, t) of candidate b; returns columns (op, read code, ref code) in forward order,
    the first aligned read base and the first genome index (window coordinates)."""
    cols = []
    state = 0  # 0: H, 1: insertion, 2: deletion
    j_min = None
    while i >= 0:
        if state == 0:
            if m.local[b] and m.scores[i + 1, t, b] <= 0:
                break
            if m.matched[i, t, b]:
                j = off + i + t - w
                cols.append(("M", read[i], ref[j]))
                j_min = j
                i -= 1
                continue
            state = 2 if m.deleted[i, t, b] else 1
            continue
        if state == 1:
            cols.append(("I", read[i], -1))
            state = 0 if m.ins_open[i, t, b] else 1
            i -= 1
            t += 1
            continue
        j = off + i + t - w
        cols.append(("D", -1, ref[j]))
        j_min = j
        state = 0 if m.del_open[i, t, b] else 2
        t -= 1
    cols.reverse()
    return cols, i + 1, j_min


_BASE = "ACGTN"


def describe(cols):
    """(NM, MD) of aligned columns: mismatches and gap bases; the SAM mismatch string."""
    nm, run, md, in_del = 0, 0, [], False
    for op, q, r in cols:
        if op == "M":
            if q == r and q < 4:
                run += 1
            else:
                nm += 1
                md.append(f"{run}{_BASE[min(r, 4)]}")
                run = 0
            in_del = False
        elif op == "D":
            nm += 1
            if not in_del:
                md.append(f"{run}^")
                run = 0
            md.append(_BASE[min(r, 4)])
            in_del = True
        else:
            nm += 1
    md.append(str(run))
    return nm, "".join(md)


def _md_ungapped(same, ref_codes):
    """MD string of an ungapped alignment from its per-base match flags."""
    parts, start = [], 0
    for at in np.flatnonzero(~same).tolist():
        parts.append(f"{at - start}{_BASE[min(ref_codes[at], 4)]}")
        start = at + 1
    parts.append(str(len(same) - start))
    return "".join(parts)


def cigar_string_runs(runs, lead, trail):
    out = [f"{lead}S"] if lead else []
    out += [f"{n}{op}" for op, n in runs if n]
    if trail:
        out.append(f"{trail}S")
    return "".join(out)


def cigar_string(ops, lead, trail):
    out = []
    if lead:
        out.append(f"{lead}S")
    prev, cnt = None, 0
    for op in ops:
        if op == prev:
            cnt += 1
        else:
            if prev:
                out.append(f"{cnt}{prev}")
            prev, cnt = op, 1
    if prev:
        out.append(f"{cnt}{prev}")
    if trail:
        out.append(f"{trail}S")
    return "".join(out)


def align_batch(reads: list[str], refs: list[str], offs: list[int], starts: list[int],
                sc: Scoring = Scoring()) -> list[Alignment | None]:
    """Align each oriented read to its genome window.

    offs[b] is the band centre: read base i sits near window index offs[b] + i.
    starts[b] is the genome position of window index 0.
    """
    B = len(reads)
    if B == 0:
        return []
    lens = np.array([len(r) for r in reads])
    n = int(lens.max())
    W = max(1, max(len(r) for r in refs))
    R = np.full((B, n), 4, dtype=np.int8)
    F = np.full((B, W), OUTSIDE, dtype=np.int8)
    for b in range(B):
        R[b, :lens[b]] = encode(reads[b])
        if refs[b]:
            F[b, :len(refs[b])] = encode(refs[b])
    return _dp_align(R, lens, F, np.array(offs, dtype=np.int64), np.array(starts, dtype=np.int64), sc)


def _dp_align(R, lens, F, off, starts, sc: Scoring) -> list[Alignment | None]:
    """Banded DP with traceback, for as many candidates at once as are fast to compute."""
    T, out, at = 2 * sc.band + 1, [], 0
    while at < len(R):
        size = max(1, min(ROW_CELLS // T, MATRIX_BYTES // (8 * T * max(1, int(lens[at])))) // 2)
        size = max(1, min(size, MATRIX_BYTES // (16 * T * max(1, int(lens[at:at + size].max())))))
        part = slice(at, at + size)
        n = int(lens[part].max())
        out += _align_part(R[part, :n], lens[part], F[part], off[part], starts[part], sc)
        at += size
    return out


def _align_part(R, lens, F, off, starts, sc: Scoring) -> list[Alignment | None]:
    B, n = R.shape
    if n == 0:
        return [None] * B
    w = sc.band
    # Both start rules in one pass: candidates 0..B-1 anchored, B..2B-1 local.
    local = np.repeat([False, True], B)
    m = _run(np.concatenate([R, R]), np.concatenate([lens, lens]), np.concatenate([F, F]), np.concatenate([off, off]), sc, local)
    each, last = np.arange(2 * B), np.concatenate([lens, lens]) - 1
    peak = m.tops.argmax(axis=0)
    # Anchored and local start, each with an end at the read's last base and a free end.
    rows = np.stack([last[:B], peak[:B], last[B:], peak[B:]], axis=1)
    tops = m.tops[rows, np.stack([each[:B], each[:B], each[B:], each[B:]], axis=1)].astype(np.int64)
    clips = np.array([0, 0, 1, 1]) + (rows != last[:B, None])
    rule = (tops - sc.clip * clips).argmax(axis=1)
    ends, raws = rows[each[:B], rule], tops[each[:B], rule]
    who = each[:B] + B * (rule > 1)
    diags = m.scores[ends + 1, :-1, who].argmax(axis=1)
    # Where a path last leaves its diagonal or starts: none, if it has no gap and begins with the read.
    starting = local[who] & (m.scores[1:, diags, who] <= 0)
    leaves = (starting | ~m.matched[:, diags, who]) & (np.arange(n)[:, None] <= ends)
    left = np.where(leaves.any(axis=0), n - 1 - leaves[::-1].argmax(axis=0), -1)
    straight = (left < 0) | starting[left, each[:B]]
    out: list[Alignment | None] = []
    for b, (raw, i_end, t_end, nb) in enumerate(zip(raws.tolist(), ends.tolist(), diags.tolist(), lens.tolist())):
        if raw <= 0:
            out.append(None)
            continue
        if straight[b]:
            q0 = int(left[b]) + 1
            j0 = int(off[b]) + q0 + t_end - w
            ref_len = i_end + 1 - q0
            q, r = R[b, q0:i_end + 1], F[b, j0:j0 + ref_len]
            same = (q == r) & (q < 4)
            nm, md = ref_len - int(np.count_nonzero(same)), _md_ungapped(same, r)
            cigar = cigar_string_runs([("M", ref_len)], q0, nb - 1 - i_end)
        else:
            cols, q0, j0 = _traceback(m, int(who[b]), i_end, t_end, R[b], F[b], int(off[b]), w)
            if j0 is None:
                out.append(None)
                continue
            ops = [c[0] for c in cols]
            nm, md = describe(cols)
            ref_len = sum(1 for x in ops if x in "MD")
            cigar = cigar_string(ops, q0, nb - 1 - i_end)
        # The reported score is the best local score, whichever end rule was taken.
        out.append(Alignment(score=max(raw, int(tops[b, 3])), qb=q0, qe=i_end + 1, rb=int(starts[b]) + j0,
                             re=int(starts[b]) + j0 + ref_len, cigar=cigar, nm=nm, md=md))
    return out
