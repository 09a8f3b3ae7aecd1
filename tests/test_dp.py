"""The banded DP kernel against worked cases and a brute-force local alignment."""

import random

from strandworks.functions.dp import Scoring, align_batch


def _genome(n=600, seed=1):
    rnd = random.Random(seed)
    return "".join(rnd.choice("ACGT") for _ in range(n))


def _other(base):
    return "C" if base == "A" else "A"


def test_worked_cases():
    g = _genome()
    f = g[200:300]
    cases = [
        (f, "100M", 100, 0),
        (f[:50] + _other(f[50]) + f[51:], "100M", 95, 1),
        (g[200:250] + g[252:302], None, 92, 2),
        (g[200:250] + "GA" + g[250:298], None, 90, 2),
        (f[:99] + _other(f[99]), "100M", 99, 1),
    ]
    res = align_batch([c[0] for c in cases], [g[100:450]] * len(cases), [100] * len(cases), [100] * len(cases))
    for (read, cigar, score, nm), a in zip(cases, res):
        assert a is not None
        assert a.score == score
        assert a.nm == nm
        if cigar:
            assert a.cigar == cigar
        assert a.rb == 200


def test_gaps_are_reported():
    g = _genome()
    a_del, a_ins = align_batch([g[200:250] + g[252:302], g[200:250] + "GA" + g[250:298]], [g[100:450]] * 2,
                               [100, 100], [100, 100])
    assert "2D" in a_del.cigar and a_del.re - a_del.rb == 102
    assert "2I" in a_ins.cigar and a_ins.re - a_ins.rb == 98


def _brute_local(read, ref, sc):
    """Full-matrix Smith-Waterman with affine gaps: best local score."""
    o, e = sc.gap_open, sc.gap_extend
    n, m = len(read), len(ref)
    neg = -10 ** 9
    H = [[0] * (m + 1) for _ in range(n + 1)]
    E = [[neg] * (m + 1) for _ in range(n + 1)]
    F = [[neg] * (m + 1) for _ in range(n + 1)]
    best = 0
    for i in range(1, n + 1):
        for j in range(1, m + 1):
            s = sc.match if read[i - 1] == ref[j - 1] else -sc.mismatch
            E[i][j] = max(H[i - 1][j] - o - e, E[i - 1][j] - e)
            F[i][j] = max(H[i][j - 1] - o - e, F[i][j - 1] - e)
            H[i][j] = max(0, H[i - 1][j - 1] + s, E[i][j], F[i][j])
            best = max(best, H[i][j])
    return best


def test_local_score_matches_brute_force():
    rnd = random.Random(7)
    sc = Scoring(band=30)
    reads, refs = [], []
    for _ in range(25):
        ref = "".join(rnd.choice("ACGT") for _ in range(60))
        read = list(ref[10:45])
        for _ in range(rnd.randint(0, 4)):
            k = rnd.randrange(len(read))
            op = rnd.random()
            if op < 0.5:
                read[k] = rnd.choice("ACGT")
            elif op < 0.75:
                del read[k]
            else:
                read.insert(k, rnd.choice("ACGT"))
        reads.append("".join(read))
        refs.append(ref)
    res = align_batch(reads, refs, [10] * len(reads), [0] * len(reads), sc)
    for read, ref, a in zip(reads, refs, res):
        want = _brute_local(read, ref, sc)
        assert a is not None and a.score == want


def test_ungapped_shortcut_agrees_with_dp():
    """Candidates finished without DP get exactly what the DP with traceback would give."""
    import numpy as np

    from strandworks.functions import dp as D

    rnd = random.Random(11)
    g = "".join(rnd.choice("ACGT") for _ in range(20000))
    reads, refs, offs, starts = [], [], [], []
    for _ in range(300):
        p, n = rnd.randint(300, 19000), rnd.choice([101, 150, 151])
        r = list(g[p:p + n])
        for _ in range(rnd.choice([0, 0, 1, 1, 2])):
            r[rnd.randrange(n)] = rnd.choice("ACGTN")
        if rnd.random() < 0.2:
            k = rnd.randint(1, 30)
            r[-k:] = [rnd.choice("ACGT") for _ in range(k)]
        reads.append("".join(r))
        refs.append(g[p - 16:p + n + 16])
        offs.append(16)
        starts.append(p - 16)
    sc = D.Scoring(band=16)
    fast = D.align_batch(reads, refs, offs, starts, sc)
    lens = np.array([len(r) for r in reads])
    R = np.full((len(reads), lens.max()), 4, np.int8)
    F = np.full((len(reads), max(map(len, refs))), D.OUTSIDE, np.int8)
    for b in range(len(reads)):
        R[b, :lens[b]] = D.encode(reads[b])
        F[b, :len(refs[b])] = D.encode(refs[b])
    full = D._dp_align(R, lens, F, np.array(offs), np.array(starts), sc)
    assert fast == full


def test_matrices_of_a_large_batch_stay_small():
    """Memory follows the band, not the number of candidates, and their company doesn't change a result."""
    import tracemalloc

    rnd, g = random.Random(3), _genome(4000)
    places = [rnd.randrange(200, 3500) for _ in range(1500)]
    reads = [g[p:p + 60] + rnd.choice(["", "GA"]) + g[p + 60 + rnd.choice([0, 2]):p + 150] for p in places]
    refs, starts = [g[p - 100:p + 260] for p in places], [p - 100 for p in places]
    tracemalloc.start()
    together = align_batch(reads, refs, [100] * len(reads), starts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 75e6
    for b in range(0, len(reads), 150):
        assert [together[b]] == align_batch([reads[b]], [refs[b]], [100], [starts[b]])
