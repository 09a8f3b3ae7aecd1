"""Exact matching against brute force on a small genome built here (made-up sequences)."""

import random

from strandworks.operators.seeds import build_seed_index, exact_matches, find_smems, kmer_spectrum
from strandworks.sources.fasta import load_fasta_genome

COMP = str.maketrans("ACGT", "TGCA")


def _rc(s):
    return s.translate(COMP)[::-1]


def _genome_lines(spark, contigs, width=7):
    rows, n = [], 0
    for name, seq in contigs:
        rows.append((n, "g.fa", n, f">{name} made up"))
        n += 1
        for i in range(0, len(seq), width):
            rows.append((n, "g.fa", n, seq[i:i + width]))
            n += 1
    return spark.createDataFrame(rows, "line_id long, file string, line_no long, text string")


def _brute_mems(read, contigs, k):
    out = set()
    for rid, seq in enumerate(contigs):
        for is_rev, r in ((False, read), (True, _rc(read))):
            n, m = len(r), len(seq)
            for d in range(-n, m):
                i = 0
                while i < n:
                    j = i + d
                    if 0 <= j < m and r[i] == seq[j] and r[i] in "ACGT":
                        s = i
                        while i < n and 0 <= i + d < m and r[i] == seq[i + d] and r[i] in "ACGT":
                            i += 1
                        if i - s >= k:
                            qb, qe = (s, i) if not is_rev else (n - i, n - s)
                            out.add((qb, qe, rid, s + d, is_rev))
                    else:
                        i += 1
    return out


def test_exact_matches_equal_brute_force(spark):
    rnd = random.Random(3)
    base = "".join(rnd.choice("ACGT") for _ in range(120))
    c0 = base + "NN" + base[:40]          # a repeat after a run of N
    c1 = _rc(base[30:90]) + "ACGTRACGT"   # reverse-strand copy and an IUPAC code
    contigs = [("c0", c0), ("c1", c1)]
    g = load_fasta_genome(_genome_lines(spark, contigs), tile_width=50)
    index, counts = build_seed_index(g.tiles, 11)
    reads = [base[10:60], _rc(base[50:100]), base[20:40] + "N" + base[41:70], "ACGT" * 10, base[100:120] + "NN" + base[:20]]
    rdf = spark.createDataFrame([("r.fq", i, s) for i, s in enumerate(reads)], "file string, rec_no long, seq string")
    got = {(r.rec_no, r.qb, r.qe, r.rid, r.rb, r.is_rev) for r in exact_matches(rdf, index, 11).collect()}
    names = {r.name: r.rid for r in g.contigs.collect()}
    want = set()
    for i, s in enumerate(reads):
        for qb, qe, rid, rb, is_rev in _brute_mems(s, [c0, c1], 11):
            want.add((i, qb, qe, names[contigs[rid][0]], rb, is_rev))
    assert got == want
    # Every k-mer occurrence is counted once.
    total = sum(r.occ * r.n_kmers for r in kmer_spectrum(counts).collect())
    assert total == index.count()


def test_smems_are_not_contained(spark):
    rnd = random.Random(5)
    base = "".join(rnd.choice("ACGT") for _ in range(200))
    g = load_fasta_genome(_genome_lines(spark, [("c0", base)]), tile_width=64)
    index, _ = build_seed_index(g.tiles, 11)
    read = base[10:50] + _rc(base[120:160])
    rdf = spark.createDataFrame([("r.fq", 0, read)], "file string, rec_no long, seq string")
    smems = find_smems(exact_matches(rdf, index, 11), min_len=11).collect()
    ivs = {(r.qb, r.qe) for r in smems}
    assert (0, 40) in ivs and (40, 80) in ivs
    for a in ivs:
        assert not any(b != a and b[0] <= a[0] and a[1] <= b[1] for b in ivs)


def test_read_match_lengths_equal_brute_force(spark):
    from collections import Counter

    from strandworks.operators.seeds import read_match_lengths

    rnd = random.Random(9)
    base = "".join(rnd.choice("ACGT") for _ in range(150))
    contigs = [("c0", base), ("c1", _rc(base[40:100]) + "NNACGT")]
    g = load_fasta_genome(_genome_lines(spark, contigs), tile_width=64)
    reads = [base[10:60], base[5:30] + "T" + base[31:55], "ACGTNACGT" + base[0:25], "".join(rnd.choice("ACGT") for _ in range(30))]
    rdf = spark.createDataFrame([("r.fq", i, s) for i, s in enumerate(reads)], "file string, rec_no long, seq string")
    got = {r.len: r.n_bases for r in read_match_lengths(rdf, g.tiles).collect()}
    texts = [c[1] for c in contigs]
    big = "\0".join(texts + [_rc(t) for t in texts])
    want = Counter()
    for s in reads:
        n = len(s)
        m = [0] * n
        for i in range(n):
            while i + m[i] < n and s[i + m[i]] in "ACGT" and s[i:i + m[i] + 1] in big:
                m[i] += 1
        cover = [0] * n
        for i in range(n):
            for j in range(i, i + m[i]):
                cover[j] = max(cover[j], m[i])
        want.update(min(v, 255) for v in cover)
    assert got == dict(want)


def test_match_lengths_need_one_pass_for_all_short_sizes(spark, capsys):
    from strandworks.operators.seeds import read_match_lengths
    tiles = spark.createDataFrame([(0, 0, 0, "ACGTTGCAAC" * 9)], "rid int, tile int, start long, seq string")
    reads = spark.createDataFrame([("a", 1, "ACGTTGCAAC")], "file string, rec_no long, seq string")
    read_match_lengths(reads, tiles).explain()
    # Two for the long matches, two for all shorter ones, one for the histogram.
    assert capsys.readouterr().out.count("MapInPandas") == 5


def test_index_of_a_compact_genome_is_not_broadcast(spark, tmp_path, capsys):
    """Tiles that compress well make a small file and many k-mers; only their measured size may lead to a broadcast."""
    from strandworks.operators.seeds import build_seed_index, exact_matches
    from strandworks.session import broadcast_by_measured_size
    own = spark.newSession()
    own.createDataFrame([(0, i, i * 10_000, "ACGTTGCAAC" * 1_000) for i in range(20)], "rid int, tile int, start long, seq string").write.parquet(str(tmp_path / "tiles"))
    broadcast_by_measured_size(own)
    reads = own.createDataFrame([("a", 1, "ACGTTGCAAC" * 5)], "file string, rec_no long, seq string")
    exact_matches(reads, build_seed_index(own.read.parquet(str(tmp_path / "tiles")))[0]).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
