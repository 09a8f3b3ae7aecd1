"""The default local aligner as one DataFrame plan.

    reads --k-mer join--> seeds --window by read--> chains --filter--> candidates
          --tile range join--> genome windows --Arrow batches, banded DP--> hits
          --per-read fold--> primary / secondary / supplementary --> SAM rows

Seeds are maximal exact matches from the k-mer index; of a seed with more than
`max_occ` loci an even sample is kept, and the share of the read that only such
seeds cover lowers its mapping quality. Chains group a read's seeds on one contig and strand
whose diagonals lie within the band. Candidates whose best seed already
covers the whole read are finished in SQL; the rest go to the vectorised
DP kernel through `mapInPandas`, one Arrow batch of candidates at a time.
Everything per read is keyed by (file, rec_no), so the shuffles are the
seed join (on k-mer), the window join (on genome tile) and the per-read
grouping; no step holds more than one read's hits in one group.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dp import Scoring, align_batch
from ..functions.seq import revcomp, rnd
from ..operators.alignments import assign_parents
from ..operators.genome import fetch_windows
from ..operators.seeds import build_seed_index, cap_seed_hits, exact_matches, find_smems, repeat_fraction
from ..session import cut_lineage, task_slots


@dataclass(frozen=True)
class AlignOptions:
    """Aligner settings (defaults of the local aligner for short and long reads)."""

    k: int = 19
    max_occ: int | None = 500
    scoring: Scoring = field(default_factory=Scoring)
    min_score: int = 30
    chain_drop: float = 0.5
    xa_ratio: float = 0.800000011920929
    xa_max: int = 5
    unpaired_penalty: int = 17


HIT_SCHEMA = ("cid long, score int, qb_o int, qe_o int, rb long, re long, cigar string, nm int, md string")


def seed_index(tiles: DataFrame, opts: AlignOptions) -> DataFrame:
    """The index of all k-mers; a frequent one may end a match that is unique as a whole."""
    return build_seed_index(tiles, opts.k)[0]


def find_seeds(reads: DataFrame, index: DataFrame, opts: AlignOptions) -> tuple[DataFrame, DataFrame | None]:
    """(seeds, repeats): matches with at most max_occ loci each, and (file, rec_no, frac_rep).

    Without max_occ all loci stay and repeats is None.
    """
    matches = exact_matches(reads, index, opts.k)
    if opts.max_occ is None:
        return matches, None
    matches = cut_lineage(matches)
    smems = find_smems(matches, max_loci=0, min_len=opts.k, min_occ=opts.max_occ + 1)
    return cap_seed_hits(matches, opts.max_occ).drop("occ"), repeat_fraction(reads, smems, opts.max_occ).filter("frac_rep > 0")


def chain_seeds(reads: DataFrame, seeds: DataFrame, opts: AlignOptions) -> DataFrame:
    """Group each read's seeds into chains of nearby diagonals on one contig and strand.

    The diagonal is taken in the orientation the read aligns in (the reverse
    complement for reverse-strand seeds), so a chain's diagonal is where read
    base 0 would sit. A new chain starts when the next diagonal is more than
    the band away. Weight is the read coverage of the chain's seeds.
    """
    n = reads.select("file", "rec_no", F.length("seq").alias("n"))
    s = seeds.join(n, ["file", "rec_no"])
    d = F.when(F.col("is_rev"), F.col("rb") - (F.col("n") - F.col("qe"))).otherwise(F.col("rb") - F.col("qb"))
    s = s.withColumn("d", d).withColumn("len", F.col("qe") - F.col("qb"))
    w = Window.partitionBy("file", "rec_no", "rid", "is_rev").orderBy("d", "qb")
    s = (s.withColumn("_gap", F.col("d") - F.lag("d").over(w))
         .withColumn("_new", F.when(F.col("_gap").isNull() | (F.col("_gap") > opts.scoring.band), 1).otherwise(0))
         .withColumn("chain", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return (s.groupBy("file", "rec_no", "rid", "is_rev", "chain")
            .agg(F.max_by("d", "len").alias("diag"), F.sum("len").alias("_sum"), F.first("n").alias("n"),
                 F.min("qb").alias("qb"), F.max("qe").alias("qe"), F.count(F.lit(1)).alias("n_seeds"),
                 F.max("len").alias("best_len"), F.min("d").alias("dmin"), F.max("d").alias("dmax"))
            .withColumn("weight", F.least(F.col("_sum"), F.col("n")))
            .drop("_sum"))


def filter_chains(chains: DataFrame, opts: AlignOptions) -> DataFrame:
    """Drop chains that a much heavier chain of the read overshadows.

    That one covers at least half of the shorter one's stretch of the read, weighs over
    1 / `chain_drop` times as much, and leads by 2 k bases. Only the read's 20 heaviest stretches
    can overshadow others, so parts of a read that align to different places all stay.
    """
    if not opts.chain_drop:
        return chains
    keys = ["file", "rec_no"]
    chains = cut_lineage(chains)  # read for the heaviest stretches and again to compare with them
    spans = chains.select(*keys, F.struct("weight", "qb", "qe").alias("_s")).distinct()
    top = spans.groupBy(*keys).agg(F.slice(F.sort_array(F.collect_list("_s"), asc=False), 1, 20).alias("_top"))
    overlap = lambda t: F.least(t["qe"], F.col("qe")) - F.greatest(t["qb"], F.col("qb"))
    over = F.exists("_top", lambda t: (overlap(t) >= 0.5 * F.least(t["qe"] - t["qb"], F.col("qe") - F.col("qb")))
                    & (F.col("weight") < opts.chain_drop * t["weight"]) & (t["weight"] - F.col("weight") >= 2 * opts.k))
    return chains.join(top, keys).filter(~over).drop("_top")


def _dp_udf(scoring: Scoring, max_cells: int = 60_000_000):
    """mapInPandas body: align candidates in chunks of similar band and length.

    Each candidate carries its own band half-width (the spread of its
    chain's diagonals plus a margin), so a chain with one diagonal costs a
    narrow band and only chains with indels pay for a wide one.
    """
    cols = ["cid", "score", "qb_o", "qe_o", "rb", "re", "cigar", "nm", "md"]

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                yield pd.DataFrame(columns=cols)
                continue
            pdf = pdf.assign(_n=pdf["oread"].str.len()).sort_values(["band", "_n"])
            recs = pdf.to_dict("records")
            rows = []
            start = 0
            while start < len(recs):
                size = 1
                while (start + size < len(recs) and recs[start + size]["band"] == recs[start]["band"]
                       and (size + 1) * max(recs[start + size]["_n"], 1) * (2 * recs[start]["band"] + 1) * 2
                       <= max_cells):
                    size += 1
                chunk = recs[start:start + size]
                sc = replace(scoring, band=int(chunk[0]["band"]))
                res = align_batch([c["oread"] for c in chunk], [c["ref"] or "" for c in chunk],
                                  [int(c["off"]) for c in chunk], [int(c["ws"]) for c in chunk], sc)
                for c, a in zip(chunk, res):
                    if a is not None:
                        rows.append((c["cid"], a.score, a.qb, a.qe, a.rb, a.re, a.cigar, a.nm, a.md))
                start += size
            yield pd.DataFrame(rows, columns=cols)
    return run


def extend_chains(reads: DataFrame, chains: DataFrame, tiles: DataFrame, contigs: DataFrame,
                  opts: AlignOptions) -> DataFrame:
    """Turn each chain into a local hit by banded affine-gap alignment around its diagonal.

    A chain whose longest seed spans the whole read is an exact hit and is
    finished here without DP. Returns file, rec_no, rid, is_rev, score, qb,
    qe (sequenced direction), rb, re, cigar, nm, md.
    """
    c = chains.withColumn("cid", F.xxhash64("file", "rec_no", "rid", "is_rev", "chain"))
    exact = c.filter(F.col("best_len") == F.col("n"))
    hits_exact = exact.select(
        "file", "rec_no", "rid", "is_rev", F.col("n").cast("int").alias("score"), F.lit(0).alias("qb"),
        F.col("n").cast("int").alias("qe"), F.col("diag").alias("rb"), (F.col("diag") + F.col("n")).alias("re"),
        F.concat(F.col("n").cast("string"), F.lit("M")).alias("cigar"), F.lit(0).alias("nm"),
        F.col("n").cast("string").alias("md"))
    lens = contigs.select(F.col("rid").cast("int").alias("rid"), F.col("len").alias("_clen"))
    # Band half-width: spread of the chain's diagonals plus a margin, in steps of 8.
    spread = F.greatest(F.col("diag") - F.col("dmin"), F.col("dmax") - F.col("diag"))
    todo = (c.filter(F.col("best_len") < F.col("n")).join(lens, "rid")
            .withColumn("band", (F.ceil((spread + 16) / 8) * 8).cast("int"))
            .withColumn("ws", F.greatest(F.lit(0), F.col("diag") - F.col("band")))
            .withColumn("we", F.least(F.col("_clen"), F.col("diag") + F.col("n") + F.col("band"))))
    win = fetch_windows(todo.select("cid", "rid", "ws", "we"), tiles, start_col="ws", end_col="we",
                        out_col="ref", key_cols=["cid", "rid", "ws", "we"])
    r = reads.select("file", "rec_no", "seq")
    cand = (todo.join(r, ["file", "rec_no"]).join(win.select("cid", "ref"), "cid", "left")
            .select("cid", F.when(F.col("is_rev"), revcomp("seq")).otherwise(F.col("seq")).alias("oread"),
                    "ref", (F.col("diag") - F.col("ws")).alias("off"), "ws", "band"))
    # DP is CPU-bound Python: spread candidates over every core explicitly
    # (AQE would otherwise coalesce these small-in-bytes partitions).
    dp = cand.repartition(task_slots(reads.sparkSession), "cid").mapInPandas(_dp_udf(opts.scoring), HIT_SCHEMA)
    hits_dp = (dp.join(todo.select("cid", "file", "rec_no", "rid", "is_rev", "n"), "cid")
               .select("file", "rec_no", "rid", "is_rev", "score",
                       F.when(F.col("is_rev"), F.col("n") - F.col("qe_o")).otherwise(F.col("qb_o")).alias("qb"),
                       F.when(F.col("is_rev"), F.col("n") - F.col("qb_o")).otherwise(F.col("qe_o")).alias("qe"),
                       "rb", "re", "cigar", "nm", "md"))
    return hits_exact.unionByName(hits_dp)


PLACE = ["file", "rec_no", "rid", "is_rev"]


def dedup_hits(hits: DataFrame, overlap: float = 0.95) -> DataFrame:
    """Remove near-identical hits of a read, keeping the higher score.

    Two hits are near-identical if they share more than `overlap` of the shorter one, both on the read and
    on the genome. Hits are taken from the best score down, and each goes if one that stays is near-identical.
    Only hits whose genome spans overlap in a row are compared, so copies elsewhere in the genome cost nothing.
    """
    same = Window.partitionBy(*PLACE, "rb", "re", "qb", "qe").orderBy(F.desc("score"), "cigar")
    hits = hits.withColumn("_r", F.row_number().over(same)).filter("_r = 1").drop("_r")
    along = Window.partitionBy(*PLACE).orderBy("rb", "re", "qb", "qe")
    reach = F.max("re").over(along.rowsBetween(Window.unboundedPreceding, -1))
    hits = hits.withColumn("_starts", F.when(F.col("rb") < reach, 0).otherwise(1))
    hits = hits.withColumn("_stretch", F.sum("_starts").over(along.rowsBetween(Window.unboundedPreceding, 0))).drop("_starts")
    rest = [c for c in hits.columns if c not in PLACE and c not in ("_stretch", "score")]

    def shared(a, b, start, end):
        return F.least(a[end], b[end]) - F.greatest(a[start], b[start]) > overlap * F.least(a[end] - a[start], b[end] - b[start])

    def keep(done, hit):
        known = F.exists(done, lambda other: shared(other, hit, "rb", "re") & shared(other, hit, "qb", "qe"))
        return F.when(known, done).otherwise(F.concat(done, F.array(hit)))

    ordered = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("_order"), "score", *rest)))
    stretches = hits.groupBy(*PLACE, "_stretch").agg(ordered.alias("_hits"))
    kept = F.when(F.size("_hits") == 1, F.col("_hits")).otherwise(F.aggregate("_hits", F.filter("_hits", lambda _: F.lit(False)), keep))
    return stretches.select(*PLACE, F.inline(kept)).drop("_order").select([c for c in hits.columns if c != "_stretch"])


def patch_hits(reads: DataFrame, hits: DataFrame, tiles: DataFrame, contigs: DataFrame, opts: AlignOptions) -> DataFrame:
    """Fuse neighbouring hits of a read across a gap that is too long for one chain.

    Neighbours must follow each other on the read and the genome, with diagonals up to two bands apart, and
    each must score more than the gap between them costs. A run of such hits is aligned once more as a
    whole; where that scores higher than its parts, it takes their place.
    """
    sc = opts.scoring
    h = (hits.join(reads.select("file", "rec_no", F.length("seq").alias("n")), ["file", "rec_no"])
         .withColumn("q0", F.when(F.col("is_rev"), F.col("n") - F.col("qe")).otherwise(F.col("qb")))
         .withColumn("q1", F.col("q0") + F.col("qe") - F.col("qb"))
         .withColumn("d0", F.col("rb") - F.col("q0")).withColumn("d1", F.col("re") - F.col("q1")))
    along = Window.partitionBy(*PLACE).orderBy("rb", "re", "q0", "q1")
    last = {c: F.lag(c).over(along) for c in ("q0", "q1", "re", "d1", "score")}
    jump = F.abs(F.col("d0") - last["d1"])
    follows = ((F.col("q0") > last["q0"]) & (F.col("q1") > last["q1"]) & (F.col("re") > last["re"]) & (jump <= 2 * sc.band)
               & (F.least("score", last["score"]) > sc.gap_open + sc.gap_extend * jump))
    runs = (h.withColumn("_new", F.when(follows, 0).otherwise(1))
            .withColumn("chain", F.sum("_new").over(along.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*PLACE, "chain")
            .agg(F.max_by("d0", "score").alias("diag"), F.min(F.least("d0", "d1")).alias("dmin"), F.max(F.greatest("d0", "d1")).alias("dmax"),
                 F.first("n").alias("n"), F.count(F.lit(1)).alias("_parts"))
            .filter("_parts > 1").withColumn("best_len", F.lit(0)))
    return dedup_hits(hits.unionByName(extend_chains(reads, cut_lineage(runs), tiles, contigs, opts)))


def rank_hits(hits: DataFrame, opts: AlignOptions, repeats: DataFrame | None = None) -> DataFrame:
    """Primary, secondary and supplementary labels, runner-up scores and MAPQ.

    repeats holds frac_rep, the share of a read in frequent seeds, which lowers MAPQ; it is returned, too.

    MAPQ follows the local aligner: from the gap between the hit's score and
    its best rival (at least k), scaled by identity and span, less a term for
    the number of close rivals; supplementary rows never exceed the main one.
    """
    h = hits.withColumn("h", F.md5(F.concat_ws("|", "file", F.col("rec_no").cast("string"), F.col("rid").cast("string"),
                                               F.col("rb").cast("string"), F.col("is_rev").cast("string"))))
    payload = ["rid", "is_rev", "rb", "re", "cigar", "nm", "md"]
    ranked = assign_parents(h, ["file", "rec_no"], payload)
    a, b = opts.scoring.match, opts.scoring.mismatch
    s = F.greatest(F.coalesce(F.col("sub"), F.lit(opts.k * a)), F.lit(opts.k * a))
    L = F.greatest(F.col("qe") - F.col("qb"), F.col("re") - F.col("rb")).cast("double")
    ident = 1 - (L * a - F.col("score")) / (a + b) / L
    t = ident * ident * F.when(L < 50, F.lit(1.0)).otherwise(3 / F.log(L))
    q = rnd(6.02 * (F.col("score") - s) / a * t * t) - rnd(4.343 * F.log(F.coalesce(F.col("sub_n"), F.lit(0)) + 1))
    mapq = F.when(s >= F.col("score"), F.lit(0)).otherwise(F.least(F.greatest(q, F.lit(0)), F.lit(60)))
    if repeats is not None:
        ranked = ranked.join(repeats.select("file", "rec_no", "frac_rep"), ["file", "rec_no"], "left").fillna(0.0, ["frac_rep"])
        mapq = F.floor(mapq * (1 - F.col("frac_rep")) + 0.499)
    else:
        ranked = ranked.withColumn("frac_rep", F.lit(0.0))
    ranked = ranked.withColumn("mapq", F.when(F.col("is_primary"), mapq).otherwise(F.lit(0)).cast("int"))
    main = Window.partitionBy("file", "rec_no")
    first_primary = F.min(F.when(F.col("is_primary"), F.col("rank"))).over(main)
    return (ranked.withColumn("_main", first_primary)
            .withColumn("role", F.when(~F.col("is_primary"), "secondary")
                        .when(F.col("rank") == F.col("_main"), "main").otherwise("supplementary"))
            .withColumn("_main_mapq", F.max(F.when(F.col("role") == "main", F.col("mapq"))).over(main))
            .withColumn("mapq", F.when(F.col("role") == "supplementary", F.least("mapq", "_main_mapq"))
                        .otherwise(F.col("mapq")))
            .drop("_main", "_main_mapq"))


def to_sam_rows(reads: DataFrame, ranked: DataFrame, contigs: DataFrame, opts: AlignOptions) -> DataFrame:
    """SAM rows: a main row per mapped read, supplementary rows, XA and SA tags; unmapped reads get one row."""
    names = F.broadcast(contigs.select(F.col("rid").cast("int").alias("rid"), F.col("name").alias("rname")))
    r = ranked.filter(F.col("score") >= opts.min_score).join(names, "rid")
    # XA: secondaries scoring at least xa_ratio of their primary, none if too many.
    sec = (r.filter(F.col("role") == "secondary").alias("x")
           .join(r.filter(F.col("role") != "secondary").select("file", "rec_no", F.col("rank").alias("parent"),
                                                               F.col("score").alias("p_score")),
                 ["file", "rec_no", "parent"])
           .filter(F.col("score") >= opts.xa_ratio * F.col("p_score")))
    xa_entry = F.concat(F.col("rname"), F.lit(","), F.when(F.col("is_rev"), "-").otherwise("+"),
                        (F.col("rb") + 1).cast("string"), F.lit(","), F.col("cigar"), F.lit(","),
                        F.col("nm").cast("string"), F.lit(";"))
    xa = (sec.groupBy("file", "rec_no", "parent")
          .agg(F.count(F.lit(1)).alias("_nx"),
               F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(
                   (-F.col("score")).alias("s"), F.col("rname").alias("n"), F.col("rb").alias("p"),
                   xa_entry.alias("e")))), lambda x: x["e"]), "").alias("xa"))
          .select("file", "rec_no", F.col("parent").alias("rank"),
                  F.when(F.col("_nx") <= opts.xa_max, F.col("xa")).alias("xa")))
    parts = r.filter(F.col("role") != "secondary").join(xa, ["file", "rec_no", "rank"], "left")
    sa_entry = F.concat_ws(",", "rname", (F.col("rb") + 1).cast("string"), F.when(F.col("is_rev"), "-").otherwise("+"),
                           "cigar", F.col("mapq").cast("string"), F.col("nm").cast("string"))
    all_parts = parts.groupBy("file", "rec_no").agg(F.collect_list(F.struct(
        F.col("role").alias("role"), F.col("rank").alias("rank"), F.concat(sa_entry, F.lit(";")).alias("e")))
        .alias("_parts"))
    parts = parts.join(all_parts, ["file", "rec_no"])
    others = F.filter("_parts", lambda p: p["rank"] != F.col("rank"))
    sa = F.when(F.size("_parts") > 1, F.array_join(F.transform(F.array_sort(others), lambda p: p["e"]), ""))
    rd = reads.select("file", "rec_no", "name", "seq", "qual", "read_group")
    mapped = parts.join(rd, ["file", "rec_no"])
    tags = F.concat_ws("\t",
                       F.concat(F.lit("NM:i:"), F.col("nm").cast("string")), F.concat(F.lit("MD:Z:"), F.col("md")),
                       F.concat(F.lit("AS:i:"), F.col("score").cast("string")),
                       F.concat(F.lit("XS:i:"), F.coalesce(F.col("sub"), F.lit(0)).cast("string")),
                       F.when(F.col("read_group").isNotNull(), F.concat(F.lit("RG:Z:"), F.col("read_group"))),
                       F.when(sa.isNotNull(), F.concat(F.lit("SA:Z:"), sa)),
                       F.when(F.col("xa").isNotNull() & (F.col("role") == "main"), F.concat(F.lit("XA:Z:"), F.col("xa"))))
    flag = (F.when(F.col("is_rev"), 16).otherwise(0) + F.when(F.col("role") == "supplementary", 2048).otherwise(0))
    sam_mapped = mapped.select(
        "file", "rec_no", F.col("name").alias("qname"), flag.cast("int").alias("flag"), "rname",
        (F.col("rb") + 1).cast("long").alias("pos"), F.col("mapq").cast("int"), "cigar",
        F.lit("*").alias("rnext"), F.lit(0).cast("long").alias("pnext"), F.lit(0).cast("long").alias("tlen"),
        F.when(F.col("is_rev"), revcomp("seq")).otherwise(F.col("seq")).alias("seq"),
        F.when(F.col("is_rev"), F.reverse("qual")).otherwise(F.col("qual")).alias("qual"),
        tags.alias("tags"), "rid", "is_rev", "score", "sub", "role")
    placed = sam_mapped.select("file", "rec_no").distinct()
    unmapped = (rd.join(placed, ["file", "rec_no"], "left_anti")
                .select("file", "rec_no", F.col("name").alias("qname"), F.lit(4).alias("flag"),
                        F.lit("*").alias("rname"), F.lit(0).cast("long").alias("pos"), F.lit(0).alias("mapq"),
                        F.lit("*").alias("cigar"), F.lit("*").alias("rnext"), F.lit(0).cast("long").alias("pnext"),
                        F.lit(0).cast("long").alias("tlen"), "seq", F.coalesce("qual", F.lit("*")).alias("qual"),
                        F.when(F.col("read_group").isNotNull(), F.concat(F.lit("RG:Z:"), F.col("read_group")))
                        .otherwise(F.lit("")).alias("tags"),
                        F.lit(None).cast("int").alias("rid"), F.lit(False).alias("is_rev"),
                        F.lit(None).cast("int").alias("score"), F.lit(None).cast("int").alias("sub"),
                        F.lit("unmapped").alias("role")))
    return sam_mapped.unionByName(unmapped)


def align_hits(reads: DataFrame, tiles: DataFrame, opts: AlignOptions = AlignOptions(),
               index: DataFrame | None = None, contigs: DataFrame | None = None, ranked: bool = True):
    """(reads, ranked hits) of single-read alignment; both checkpointed. Without `ranked`, plain hits.

    `reads` has file, rec_no, name, seq, qual, read_group (normalised
    bases). The reads, the index and the ranked hits are each read by
    several branches of a plan, so they are checkpointed to the shared
    checkpoint folder: a lost executor then recomputes from there, and no
    branch re-runs the DP.
    """
    reads = cut_lineage(reads.select("file", "rec_no", "name", "seq", "qual", "read_group"))
    index = cut_lineage(index if index is not None else seed_index(tiles, opts))
    seeds, repeats = find_seeds(reads, index, opts)
    chains = cut_lineage(filter_chains(chain_seeds(reads, seeds, opts), opts))
    hits = cut_lineage(dedup_hits(extend_chains(reads, chains, tiles, contigs, opts)))
    hits = patch_hits(reads, hits, tiles, contigs, opts)
    return reads, cut_lineage(rank_hits(hits, opts, repeats) if ranked else hits)


def align_reads(reads: DataFrame, tiles: DataFrame, contigs: DataFrame, opts: AlignOptions = AlignOptions(),
                index: DataFrame | None = None) -> DataFrame:
    """Align single reads: SAM rows (qname, flag, rname, pos, mapq, cigar, ..., tags) plus keys."""
    reads, ranked = align_hits(reads, tiles, opts, index, contigs)
    return to_sam_rows(reads, ranked, contigs, opts)


SAM_COLUMNS = ["qname", "flag", "rname", "pos", "mapq", "cigar", "rnext", "pnext", "tlen", "seq", "qual", "tags",
               "file"]

