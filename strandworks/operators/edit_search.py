"""All places where a short read fits the genome within a number of edits.

A read with a budget of d edits is cut into d + 1 pieces. Wherever the read fits, at least one piece is
unchanged, so joining the pieces with the genome's k-mers finds every such place, also in repeats. The
places are gathered in bins of `BIN` bases, and each bin's stretch of genome is searched once with the
whole read.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.edits import describe, end_distances, placements
from ..functions.seq import is_acgt, kmer_code, kmer_code_rc, revcomp
from ..session import cut_lineage, task_slots
from .genome import fetch_windows
from .seeds import genome_kmers_of_sizes

BIN = 64
#: Pairs of a read and a stretch that are searched together.
PAIRS = 4_096
HIT_SCHEMA = "file string, rec_no long, rid int, is_rev boolean, rb long, re long, nm int, cigar string, md string, score int, qb int, qe int, n int, d int"


def read_pieces(reads: DataFrame) -> DataFrame:
    """d + 1 pieces of each read: file, rec_no, n, d, k, q (its place in the read), kmer and r_flipped.

    A piece is cut to its first k bases, k being the largest odd number up to 31 that all pieces of the read have.
    """
    length = F.floor(F.col("n") / (F.col("d") + 1))
    k = F.least(F.lit(31), length - (length + 1) % 2).cast("int")
    pieces = (reads.filter("n > d").withColumn("k", k)
              .select("file", "rec_no", "n", "d", "k", "seq", F.explode(F.expr("sequence(0, d)")).alias("_i"))
              .withColumn("q", F.floor(F.col("_i") * F.col("n") / (F.col("d") + 1)).cast("int"))
              .withColumn("_piece", F.expr("substring(seq, q + 1, k)")).filter(is_acgt("_piece")))
    fwd, rc = kmer_code("_piece"), kmer_code_rc("_piece")
    return pieces.select("file", "rec_no", "n", "d", "k", "q", F.least(fwd, rc).alias("kmer"), (rc < fwd).alias("r_flipped"))


def candidate_bins(pieces: DataFrame, tiles: DataFrame) -> DataFrame:
    """Bins of genome places at which a read with an unchanged piece may start: file, rec_no, n, d, rid, is_rev, bin."""
    sizes = sorted(k for (k,) in pieces.select("k").distinct().collect())  # at most 16
    if not sizes:
        return pieces.select("file", "rec_no", "n", "d", F.lit(0).alias("rid"), F.lit(False).alias("is_rev"), F.lit(0).cast("long").alias("bin")).limit(0)
    found = pieces.join(genome_kmers_of_sizes(tiles, sizes), ["k", "kmer"])
    is_rev = F.col("r_flipped") != F.col("flipped")
    start = F.col("pos") - F.when(is_rev, F.col("n") - F.col("q") - F.col("k")).otherwise(F.col("q"))
    bins = F.array_distinct(F.array(*(F.floor((start + side * F.col("d")) / BIN) for side in (-1, 1))))
    return found.select("file", "rec_no", "n", "d", "rid", is_rev.alias("is_rev"), F.explode(bins).alias("bin")).distinct()


def _search(batches):
    """mapInPandas body: reads and their bins' stretches -> places."""
    columns = [c.split()[0] for c in HIT_SCHEMA.split(", ")]
    for rows in batches:
        rows, out = rows.sort_values("n"), []
        for at in range(0, len(rows), PAIRS):
            part = rows.iloc[at:at + PAIRS]
            distances = end_distances(part["oread"].tolist(), part["ref"].tolist())
            within = np.arange(distances.shape[1]) <= part["ref"].str.len().to_numpy()[:, None]
            fits = (within & (distances <= part["d"].to_numpy()[:, None])).any(axis=1)  # few pairs do
            for row, own in zip(part[fits].itertuples(index=False), distances[fits]):
                for end, edits, gapped in placements(row.oread, row.ref, own, row.d):
                    if (row.ws + end - row.n) // BIN != row.bin:
                        continue  # a neighbouring bin has it
                    start, cigar, md, mismatches, gaps = describe(row.oread, row.ref, end, edits, gapped)
                    score = row.n - 3 * mismatches - 11 * gaps - 4 * (edits - mismatches - gaps)
                    out.append((row.file, row.rec_no, row.rid, row.is_rev, row.ws + start, row.ws + end, edits, cigar, md, score, 0, row.n, row.n, row.d))
        yield pd.DataFrame(out, columns=columns)


def bounded_search(reads: DataFrame, tiles: DataFrame, contigs: DataFrame) -> DataFrame:
    """Every place where a read fits end to end with at most d mismatches, inserted and deleted bases.

    reads has file, rec_no, seq and d. Returns the place (rid, is_rev, rb, re), its edits (nm, cigar, md), a
    score (the read's length less 3 a mismatch, 11 a gap and 4 each further base of it), and the read's span
    (qb 0, qe n). Places that differ by a shift of up to d bases count once, with the fewest edits, unless
    they need no gap.
    """
    return search_bins(reads, candidate_bins(read_pieces(reads.withColumn("n", F.length("seq"))), tiles), tiles, contigs)


def search_bins(reads: DataFrame, bins: DataFrame, tiles: DataFrame, contigs: DataFrame) -> DataFrame:
    """The places of `bounded_search` at which a read starts in one of its bins."""
    slots = task_slots(reads.sparkSession)
    bins = cut_lineage(bins.repartition(slots, "file", "rec_no", "rid", "bin"))
    lengths = contigs.select(F.col("rid").cast("int").alias("rid"), F.col("len").alias("_len"))
    bins = (bins.join(F.broadcast(lengths), "rid").withColumn("ws", F.greatest(F.lit(0), F.col("bin") * BIN - 3 * F.col("d")))
            .withColumn("we", F.least("_len", (F.col("bin") + 1) * BIN + F.col("n") + F.col("d"))))
    texts = fetch_windows(bins.select("rid", "ws", "we").distinct(), tiles, start_col="ws", end_col="we", out_col="ref")
    pairs = (bins.join(texts, ["rid", "ws", "we"]).join(reads.select("file", "rec_no", "seq"), ["file", "rec_no"])
             .select("file", "rec_no", "n", "d", "rid", "is_rev", "bin", "ws", "ref", F.when(F.col("is_rev"), revcomp("seq")).otherwise(F.col("seq")).alias("oread")))
    return pairs.repartition(slots, "file", "rec_no", "bin").mapInPandas(_search, HIT_SCHEMA)
