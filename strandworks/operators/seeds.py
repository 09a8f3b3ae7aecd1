"""Seed index and exact-match search: the substring join of reads with the genome.

The genome index is a table of canonical k-mers (2-bit codes in a long),
each with its contig position, strand flag and the bases just before and
after it. Reads are exploded into their k-mers and equi-joined on the code.
Because the neighbouring bases travel with each index row, a join row can
tell on its own whether the match extends left or right, so only the two
rows that start and end each maximal match survive the join; a small
window per (read, diagonal) then pairs them. Hot k-mers (repeats) are
split across tasks by AQE's skew-join handling; `cap_seed_hits` samples
their loci for the aligner.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.kmers import kmer_codes
from ..functions.seq import complement, kmer_code, kmer_code_rc
from ..session import task_slots
from .ordering import prefix_sum

DEFAULT_K = 19


def _only_acgt(c) -> F.Column:
    return F.length(F.translate(c, "ACGT", "")) == 0


GENOME_KMER_SCHEMA = "kmer long, rid int, pos long, flipped boolean, prev_base string, next_base string"
READ_KMER_SCHEMA = "file string, rec_no long, q int, kmer long, r_flipped boolean, r_prev string, r_next string"


def _genome_kmer_rows(k: int):
    """mapInPandas body: extended tiles -> one row per ACGT-only k-mer."""
    cols = ["kmer", "rid", "pos", "flipped", "prev_base", "next_base"]

    def run(batches):
        for pdf in batches:
            out = []
            for rid, start, o, ext, n in zip(pdf["rid"], pdf["start"], pdf["_o"], pdf["_ext"], pdf["_n"]):
                pos, fwd, rc = kmer_codes(ext, k)
                keep = (pos >= o) & (pos < o + n)
                pos, fwd, rc = pos[keep], fwd[keep], rc[keep]
                chars = np.frombuffer(ext.encode("ascii", "replace"), dtype="S1").astype(str)
                prev = np.where(pos > 0, chars[np.maximum(pos - 1, 0)], None)
                nxt = np.where(pos + k < len(ext), chars[np.minimum(pos + k, len(ext) - 1)], None)
                out.append(pd.DataFrame({"kmer": np.minimum(fwd, rc), "rid": rid, "pos": start + pos - o,
                                         "flipped": rc < fwd, "prev_base": prev, "next_base": nxt}))
            yield pd.concat(out, ignore_index=True) if out else pd.DataFrame(columns=cols)
    return run


def genome_kmers(tiles: DataFrame, k: int = DEFAULT_K, with_neighbours: bool = True) -> DataFrame:
    """Every k-mer of the genome made only of A, C, G, T, with canonical code.

    Each tile is extended by the last base of the previous tile and the
    first k bases of the next one (an equi-join on (rid, tile +/- 1)), so
    k-mers crossing tile edges are found once, by the tile of their first
    base. Tiles are spread over the cluster by hash, and each task codes its
    tiles' k-mers with NumPy (`kmer_codes`).
    """
    rows = _extended_tiles(tiles, k).mapInPandas(_genome_kmer_rows(k), GENOME_KMER_SCHEMA)
    if not with_neighbours:
        rows = rows.select("kmer", "rid", "pos", "flipped")
    return rows


def _extended_tiles(tiles: DataFrame, k: int) -> DataFrame:
    """Tiles with the last base of the previous tile (_o of them) and the first k bases of the next one: rid, start, _o, _n, _ext."""
    t = tiles.select("rid", "tile", "start", "seq")
    prev = t.select("rid", (F.col("tile") + 1).alias("tile"), F.substring("seq", -1, 1).alias("_prev"))
    nxt = t.select("rid", (F.col("tile") - 1).alias("tile"), F.substring("seq", 1, k).alias("_next"))
    nparts = task_slots(tiles.sparkSession)
    return (t.join(prev, ["rid", "tile"], "left").join(nxt, ["rid", "tile"], "left")
            .select(F.col("rid").cast("int").alias("rid"), F.col("start").cast("long").alias("start"),
                    F.length(F.coalesce("_prev", F.lit(""))).alias("_o"), F.length("seq").alias("_n"),
                    F.concat(F.coalesce("_prev", F.lit("")), "seq", F.coalesce("_next", F.lit(""))).alias("_ext"))
            .repartition(nparts, "rid", "start"))


def genome_kmers_of_sizes(tiles: DataFrame, sizes: list[int]) -> DataFrame:
    """The genome's k-mers for every k in sizes, from one pass over its tiles: k, kmer, rid, pos, flipped."""

    def run(batches):
        for pdf in batches:
            for rid, start, o, ext, n in zip(pdf["rid"], pdf["start"], pdf["_o"], pdf["_ext"], pdf["_n"]):
                for k in sizes:
                    pos, fwd, rc = kmer_codes(ext, k)
                    keep = (pos >= o) & (pos < o + n)
                    pos, fwd, rc = pos[keep], fwd[keep], rc[keep]
                    yield pd.DataFrame({"k": np.int32(k), "kmer": np.minimum(fwd, rc), "rid": np.int32(rid), "pos": start + pos - o, "flipped": rc < fwd})

    return _extended_tiles(tiles, max(sizes)).mapInPandas(run, "k int, kmer long, rid int, pos long, flipped boolean")


def build_seed_index(tiles: DataFrame, k: int = DEFAULT_K) -> tuple[DataFrame, DataFrame]:
    """(index, kmer_counts) for odd k <= 31.

    index: kmer, rid, pos, flipped, prev_base, next_base (one row per valid
    position); kmer_counts: kmer, occ. Odd k means no k-mer is its own
    reverse complement, so every occurrence has one strand.
    """
    if k % 2 == 0 or not 1 <= k <= 31:
        raise ValueError(f"k must be odd and at most 31, got {k}")
    index = genome_kmers(tiles, k)
    counts = index.groupBy("kmer").agg(F.count(F.lit(1)).alias("occ"))
    return index, counts


def kmer_spectrum(kmer_counts: DataFrame) -> DataFrame:
    """How many distinct canonical k-mers occur exactly occ times."""
    return kmer_counts.groupBy("occ").agg(F.count(F.lit(1)).alias("n_kmers"))


def approx_distinct_kmers(tiles: DataFrame, contigs: DataFrame, k: int = DEFAULT_K,
                          rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct canonical k-mers per genome file.

    rsd 0.01 keeps the estimate well inside 3% of the exact count; the
    sketch is merged map-side, so no k-mer is shuffled.
    """
    km = genome_kmers(tiles, k, with_neighbours=False)
    files = F.broadcast(contigs.select(F.col("rid").cast("int").alias("rid"), "file"))
    return (km.join(files, "rid").groupBy("file")
            .agg(F.approx_count_distinct("kmer", rsd).cast("double").alias("estimate")))


def _read_kmer_rows(k: int):
    """mapInPandas body: reads -> one row per ACGT-only k-mer with neighbouring bases.

    The reads of a batch are coded together: their texts are joined with a
    separator that is never a base, so no valid k-mer spans two reads.
    """

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            seqs = pdf["seq"].tolist()
            lens = np.array([len(x) for x in seqs], dtype=np.int64)
            starts = np.concatenate([[0], np.cumsum(lens + 1)[:-1]])
            text = "\0".join(seqs)
            pos, fwd, rc = kmer_codes(text, k)
            idx = np.searchsorted(starts, pos, side="right") - 1
            q = pos - starts[idx]
            raw = np.frombuffer(text.encode("ascii", "replace"), dtype="S1")
            has_prev = q > 0
            has_next = q + k < lens[idx]
            prev = np.where(has_prev, raw[np.maximum(pos - 1, 0)].astype(str), None)
            nxt = np.where(has_next, raw[np.minimum(pos + k, len(raw) - 1)].astype(str), None)
            yield pd.DataFrame({"file": pdf["file"].to_numpy()[idx], "rec_no": pdf["rec_no"].to_numpy()[idx],
                                "q": q.astype(np.int32), "kmer": np.minimum(fwd, rc), "r_flipped": rc < fwd,
                                "r_prev": prev, "r_next": nxt})
    return run


def read_kmers(reads: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Every ACGT-only k-mer of each read with its neighbouring read bases.

    `reads` has file, rec_no, seq (normalised: ACGTN only). Codes are
    computed per read with NumPy inside the task that holds the read.
    """
    r = reads.select("file", "rec_no", "seq").filter(F.length("seq") >= k)
    r = r.repartition(task_slots(reads.sparkSession), "file", "rec_no")
    return r.mapInPandas(_read_kmer_rows(k), READ_KMER_SCHEMA)


def read_kmers_of_sizes(reads: DataFrame, sizes: list[int]) -> DataFrame:
    """Each read's k-mers for every k in sizes, from one pass over the reads: file, rec_no, q, k, kmer."""
    bodies = [(k, _read_kmer_rows(k)) for k in sizes]

    def run(batches):
        for pdf in batches:
            for k, kmers in bodies:
                for rows in kmers([pdf]):
                    yield rows[["file", "rec_no", "q", "kmer"]].assign(k=np.int32(k))[["file", "rec_no", "q", "k", "kmer"]]

    r = reads.select("file", "rec_no", "seq").filter(F.length("seq") > 0).repartition(task_slots(reads.sparkSession), "file", "rec_no")
    return r.mapInPandas(run, "file string, rec_no long, q int, k int, kmer long")


def _same(a, b):
    """Bases that extend a match: equal and unambiguous."""
    return F.coalesce((a == b) & a.isin("A", "C", "G", "T"), F.lit(False))


def exact_matches(reads: DataFrame, index: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Every maximal exact match of at least k bases, on both strands, with no cap on loci.

    Returns file, rec_no, qb, qe, rid, rb, is_rev; qb and qe are in the
    read's sequenced direction and rb on the contig's forward strand.
    """
    rk = read_kmers(reads, k)
    j = rk.join(index, "kmer")
    is_rev = F.col("r_flipped") != F.col("flipped")
    left_ext = F.when(is_rev, _same(F.col("r_prev"), complement(F.col("next_base")))).otherwise(
        _same(F.col("r_prev"), F.col("prev_base")))
    right_ext = F.when(is_rev, _same(F.col("r_next"), complement(F.col("prev_base")))).otherwise(
        _same(F.col("r_next"), F.col("next_base")))
    ends = (j.select("file", "rec_no", "q", "rid", "pos", is_rev.alias("is_rev"),
                     (~left_ext).alias("L"), (~right_ext).alias("R"))
            .filter(F.col("L") | F.col("R"))
            .withColumn("diag", F.when(F.col("is_rev"), F.col("pos") + F.col("q")).otherwise(F.col("pos") - F.col("q"))))
    # Dealt out by read, so that what is counted for each read or seed later needs no further shuffle.
    ends = ends.drop("pos").repartition("file", "rec_no")
    w = Window.partitionBy("file", "rec_no", "rid", "is_rev", "diag").orderBy("q")
    paired = ends.withColumn("_next_q", F.lead("q").over(w)).filter("L")
    qe = F.when(F.col("R"), F.col("q") + k).otherwise(F.col("_next_q") + k)
    out = paired.withColumn("qb", F.col("q")).withColumn("qe", qe)
    rb = F.when(F.col("is_rev"), F.col("diag") + k - F.col("qe")).otherwise(F.col("diag") + F.col("qb"))
    return out.select("file", "rec_no", F.col("qb").cast("int"), F.col("qe").cast("int"),
                      F.col("rid").cast("int"), rb.cast("long").alias("rb"), "is_rev")


def find_smems(matches: DataFrame, max_loci: int = 20, min_len: int = DEFAULT_K, min_occ: int = 1) -> DataFrame:
    """SMEMs (matching intervals contained in no longer one) with occurrence counts.

    Every occurrence of an SMEM is a maximal match with exactly its
    interval, so occ counts match rows. Loci are gathered only for seeds
    with at most `max_loci` occurrences, so no group collects an unbounded list,
    and in the same pass that counts them.
    """
    keys = ["file", "rec_no", "qb", "qe"]
    m = matches.filter(F.col("qe") - F.col("qb") >= min_len)
    locus = F.struct(F.col("rid").cast("int").alias("rid"), F.col("rb").cast("long").alias("pos"), "is_rev")
    loci = F.array().cast("array<struct<rid:int,pos:bigint,is_rev:boolean>>")
    if max_loci:
        m = m.withColumn("_n", F.row_number().over(Window.partitionBy(*keys).orderBy("rid", "rb", "is_rev")))
        iv = m.groupBy(*keys).agg(F.count(F.lit(1)).alias("occ"), F.collect_list(F.when(F.col("_n") <= max_loci, locus)).alias("_loci"))
        loci = F.when(F.col("occ") <= max_loci, F.array_sort("_loci")).otherwise(loci)
    else:
        iv = m.groupBy(*keys).agg(F.count(F.lit(1)).alias("occ"))
    w = (Window.partitionBy("file", "rec_no").orderBy(F.col("qb").asc(), F.col("qe").desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    smem = (iv.withColumn("_cover", F.max("qe").over(w))
            .filter((F.col("_cover").isNull() | (F.col("_cover") < F.col("qe"))) & (F.col("occ") >= min_occ))
            .drop("_cover"))
    return smem.select(*keys, F.col("occ").cast("long"), loci.alias("loci"))


def cap_seed_hits(matches: DataFrame, max_occ: int = 500) -> DataFrame:
    """Keep an evenly spaced sample of `max_occ` loci of each very frequent seed.

    The rank of a locus within its seed is a two-level prefix sum over
    genome-ordered bins, so a seed with millions of loci is many tasks.
    """
    keys = ["file", "rec_no", "qb", "qe"]
    okey = (F.col("rid").cast("long") * F.lit(1 << 40) + F.col("rb") * 2 + F.col("is_rev").cast("long"))
    m = matches.withColumn("_okey", okey)
    occ = m.groupBy(*keys).agg(F.count(F.lit(1)).alias("occ"))
    m = m.join(occ, keys)
    small = m.filter(F.col("occ") <= max_occ)
    big = prefix_sum(m.filter(F.col("occ") > max_occ).withColumn("_one", F.lit(1)), keys, "_okey", "_one", "_r",
                     bin_size=1 << 20)
    step = F.floor(F.col("occ") / max_occ)
    big = big.filter((F.col("_r") % step == 0) & (F.floor(F.col("_r") / step) < max_occ))
    cols = keys + ["rid", "rb", "is_rev", F.col("occ").cast("long").alias("occ")]
    return small.select(*cols).unionByName(big.select(*cols))


def repeat_fraction(reads: DataFrame, smems: DataFrame, max_occ: int = 500) -> DataFrame:
    """Share of each read covered by SMEMs occurring more than `max_occ` times."""
    rep = smems.filter(F.col("occ") > max_occ).select("file", "rec_no", "qb", "qe")
    w = Window.partitionBy("file", "rec_no").orderBy("qb", "qe").rowsBetween(Window.unboundedPreceding, -1)
    isl = (rep.withColumn("_reach", F.max("qe").over(w))
           .withColumn("_new", F.when(F.col("_reach").isNull() | (F.col("qb") > F.col("_reach")), 1).otherwise(0))
           .withColumn("_g", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    cov = (isl.groupBy("file", "rec_no", "_g").agg((F.max("qe") - F.min("qb")).alias("_len"))
           .groupBy("file", "rec_no").agg(F.sum("_len").alias("_cov")))
    n = F.length("seq")
    return (reads.select("file", "rec_no", "seq").join(cov, ["file", "rec_no"], "left")
            .select("file", "rec_no", F.when(n > 0, F.coalesce("_cov", F.lit(0)) / n).otherwise(F.lit(0.0))
                    .cast("double").alias("frac_rep")))


def locate_exact_reads(reads: DataFrame, tiles: DataFrame, index: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Count the loci where each read occurs verbatim (both strands) and report the first.

    Reads of at least k bases: the read's first k-mer gives candidate loci
    from the index; the genome window under each candidate is fetched by a
    tile range join and compared with the whole read. Shorter reads join a
    k-mer table of their own length built on the fly.
    """
    from .genome import fetch_windows

    r = reads.select("file", "rec_no", "seq", F.length("seq").alias("n"))
    ok = r.filter((F.col("n") > 0) & _only_acgt(F.col("seq")))
    long_reads = ok.filter(F.col("n") >= k)
    first = long_reads.withColumn("_km", F.substring("seq", 1, k))
    fwd, rc = kmer_code("_km"), kmer_code_rc("_km")
    first = first.select("file", "rec_no", "seq", "n", F.least(fwd, rc).alias("kmer"), (rc < fwd).alias("r_flipped"))
    cand = first.join(index.select("kmer", "rid", "pos", "flipped"), "kmer")
    is_rev = F.col("r_flipped") != F.col("flipped")
    cand = (cand.withColumn("is_rev", is_rev)
            .withColumn("ws", F.when(F.col("is_rev"), F.col("pos") + k - F.col("n")).otherwise(F.col("pos")))
            .withColumn("we", F.col("ws") + F.col("n"))
            .filter(F.col("ws") >= 0))
    win = fetch_windows(cand.select("rid", "ws", "we").distinct(), tiles, start_col="ws", end_col="we",
                        out_col="ref")
    hits = (cand.join(win, ["rid", "ws", "we"])
            .filter(F.when(F.col("is_rev"), F.reverse(complement(F.col("ref")))).otherwise(F.col("ref"))
                    == F.col("seq"))
            .select("file", "rec_no", "rid", F.col("ws").alias("pos"), "is_rev"))
    short = ok.filter(F.col("n") < k)
    for length in [row[0] for row in short.select("n").distinct().collect()]:
        km = genome_kmers(tiles, int(length), with_neighbours=False).withColumnRenamed("flipped", "g_flipped")
        s = short.filter(F.col("n") == length)
        sf, sr = kmer_code("seq"), kmer_code_rc("seq")
        s = s.select("file", "rec_no", F.least(sf, sr).alias("kmer"), sf.alias("_f"), sr.alias("_r"))
        j = s.join(km, "kmer")
        # Codes of the genome window and of its reverse complement; a
        # palindromic read matches both strands at one position.
        g_fwd = F.when(F.col("g_flipped"), F.greatest("_f", "_r")).otherwise(F.least("_f", "_r"))
        g_rev = F.when(F.col("g_flipped"), F.least("_f", "_r")).otherwise(F.greatest("_f", "_r"))
        fwd_hit = j.filter(g_fwd == F.col("_f")).select("file", "rec_no", "rid", "pos", F.lit(False).alias("is_rev"))
        rev_hit = j.filter(g_rev == F.col("_f")).select("file", "rec_no", "rid", "pos", F.lit(True).alias("is_rev"))
        hits = hits.unionByName(fwd_hit).unionByName(rev_hit)
    best = hits.groupBy("file", "rec_no").agg(
        F.count(F.lit(1)).alias("n_loci"), F.min(F.struct("rid", "pos", "is_rev")).alias("_b"))
    return (reads.select("file", "rec_no").join(best, ["file", "rec_no"], "left")
            .select("file", "rec_no", F.coalesce("n_loci", F.lit(0)).cast("long").alias("n_loci"),
                    F.col("_b.rid").cast("int").alias("rid"), F.col("_b.pos").cast("long").alias("pos"),
                    F.col("_b.is_rev").alias("is_rev")))


def _match_length_histogram(pdf_iter, cap: int = 255):
    """mapInPandas body: per read, matching statistics M(s) -> histogram of L(i).

    L(i), the longest matching substring covering base i, is the largest
    M(s) with s <= i < s + M(s).
    """
    for pdf in pdf_iter:
        counts: dict[int, int] = {}
        for n, qs, ms in zip(pdf["n"], pdf["qs"], pdf["ms"]):
            n = int(n)
            m = np.zeros(n, dtype=np.int64)
            if qs is not None and len(qs):
                m[np.asarray(qs, dtype=np.int64)] = np.asarray(ms, dtype=np.int64)
            best = np.zeros(n, dtype=np.int64)
            for s in np.nonzero(m)[0]:
                e = min(n, s + m[s])
                np.maximum(best[s:e], m[s], out=best[s:e])
            vals, cnt = np.unique(np.minimum(best, cap), return_counts=True)
            for v, c in zip(vals.tolist(), cnt.tolist()):
                counts[v] = counts.get(v, 0) + c
        yield pd.DataFrame({"len": list(counts.keys()), "n_bases": list(counts.values())},
                           dtype="int64")


def read_match_lengths(reads: DataFrame, tiles: DataFrame, k: int = DEFAULT_K, cap: int = 255) -> DataFrame:
    """Histogram over read bases of the longest exact genome match covering each base (capped).

    Matching statistics M(s), the longest match starting at read position s,
    come from the maximal exact matches (lengths >= k: M(s) = max qe - s over
    matches holding s) and, below k, from one semi join of the read's l-mers
    with the genome's distinct canonical l-mers for l = 1..k-1 (matching is
    closed under prefixes, so M(s) is the largest l that occurs). Per read,
    L(i) = max M(s) over s <= i < s + M(s); N never matches.
    """
    index = genome_kmers(tiles, k)
    mems = exact_matches(reads, index, k).select("file", "rec_no", "qb", "qe").distinct()
    long_m = (mems.withColumn("q", F.explode(F.sequence(F.col("qb"), F.col("qe") - k)))
              .groupBy("file", "rec_no", "q").agg(F.max(F.col("qe") - F.col("q")).alias("m")))
    shorter = list(range(1, k))
    known = genome_kmers_of_sizes(tiles, shorter).select("k", "kmer").distinct()
    short = read_kmers_of_sizes(reads, shorter).join(known, ["k", "kmer"], "left_semi")
    m = (long_m.unionByName(short.select("file", "rec_no", F.col("q").cast("long").alias("q"), F.col("k").alias("m")))
         .groupBy("file", "rec_no", "q").agg(F.max("m").alias("m")))
    per_read = (reads.select("file", "rec_no", F.length("seq").alias("n"))
                .join(m.groupBy("file", "rec_no").agg(F.collect_list("q").alias("qs"), F.collect_list("m").alias("ms")),
                      ["file", "rec_no"], "left"))
    hist = per_read.mapInPandas(lambda it: _match_length_histogram(it, cap), "len long, n_bases long")
    return hist.groupBy("len").agg(F.sum("n_bases").alias("n_bases")).select(
        F.col("len").cast("int"), F.col("n_bases").cast("long"))
