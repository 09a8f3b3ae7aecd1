"""FASTA text (one row per line) to contig tiles.

A genome arrives as lines with their file and line number. Each sequence line
is assigned to the header that opens its record, placed at its offset within
the contig, and cut into fixed-width tiles so that no row ever holds a whole
chromosome.

Scale notes: headers are bounded by the number of contigs, so the header and
bin tables are small and broadcast. Prefix sums over a chromosome of
millions of lines are done in two levels (per bin of lines, then within a
bin), so no window ever partitions by a whole contig or file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.seq import strip_cr

TILE_WIDTH = 10_000
# Lines per bin for the two-level prefix sums and the header range join.
LINE_BIN = 4096


@dataclass
class Genome:
    """Tiles of genome text plus one row per contig."""

    tiles: DataFrame    # rid, name, tile, start, seq
    contigs: DataFrame  # rid, name, comment, file, len, offset


def _clean_lines(lines: DataFrame) -> DataFrame:
    return (lines.select("file", "line_no", strip_cr("text").alias("text"))
            .filter(F.col("text") != ""))


def _headers(lines: DataFrame, order_cols: list[str]) -> DataFrame:
    """One row per '>' line with name, comment and the line range it owns."""
    hdr = (lines.filter(F.col("text").startswith(">"))
           .select("file", F.col("line_no").alias("h_line"),
                   F.regexp_extract("text", r"^>([^\s]*)", 1).alias("name"),
                   F.when(F.col("text").rlike(r"^>[^\s]*\s"),
                          F.regexp_extract("text", r"^>[^\s]*\s(.*)$", 1)).alias("comment")))
    # Headers are bounded by the number of contigs: a global window is fine.
    w_file = Window.partitionBy("file").orderBy("h_line")
    return (hdr.withColumn("h_end", F.lead("h_line").over(w_file))
            .withColumn("rid", (F.row_number().over(Window.orderBy(*order_cols)) - 1).cast("int")))


def _assign_lines(lines: DataFrame, hdr: DataFrame) -> DataFrame:
    """Attach each non-header line to the header whose range holds it.

    A range join made an equi-join: header ranges are exploded into the line
    bins they touch (a small table, broadcast), lines join on (file, bin).
    """
    last = lines.groupBy("file").agg(F.max("line_no").alias("last_line"))
    ranges = (hdr.join(F.broadcast(last), "file")
              .withColumn("h_stop", F.coalesce(F.col("h_end") - 1, F.col("last_line")))
              .withColumn("bin", F.explode(F.sequence(
                  F.floor(F.col("h_line") / LINE_BIN), F.floor(F.col("h_stop") / LINE_BIN))))
              .select("file", "bin", "h_line", "h_stop", "rid"))
    body = (lines.filter(~F.col("text").startswith(">"))
            .withColumn("bin", F.floor(F.col("line_no") / LINE_BIN)))
    return (body.join(F.broadcast(ranges), ["file", "bin"])
            .filter((F.col("line_no") > F.col("h_line")) & (F.col("line_no") <= F.col("h_stop")))
            .select("rid", "line_no", F.upper("text").alias("seq"), F.length("text").alias("n")))


def _line_offsets(body: DataFrame) -> DataFrame:
    """Offset of each line within its contig by a two-level prefix sum."""
    b = body.withColumn("bin", F.floor(F.col("line_no") / LINE_BIN))
    bins = b.groupBy("rid", "bin").agg(F.sum("n").alias("bin_n"))
    bins = bins.withColumn("bin_off", F.coalesce(F.sum("bin_n").over(
        Window.partitionBy("rid").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    w = Window.partitionBy("rid", "bin").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    return (b.join(F.broadcast(bins.select("rid", "bin", "bin_off")), ["rid", "bin"])
            .withColumn("off", F.col("bin_off") + F.coalesce(F.sum("n").over(w), F.lit(0)))
            .select("rid", "line_no", "seq", "n", "off"))


def _tile(placed: DataFrame, width: int) -> DataFrame:
    """Cut placed lines into tile pieces and concatenate each tile in order."""
    pieces = (placed.filter(F.col("n") > 0)
              .withColumn("tile", F.explode(F.sequence(
                  F.floor(F.col("off") / width), F.floor((F.col("off") + F.col("n") - 1) / width))))
              .withColumn("p0", F.greatest(F.col("off"), F.col("tile") * width))
              .withColumn("p1", F.least(F.col("off") + F.col("n"), (F.col("tile") + 1) * width))
              .select("rid", "tile", "p0",
                      F.expr("substring(seq, int(p0 - off) + 1, int(p1 - p0))").alias("piece")))
    return (pieces.groupBy("rid", "tile")
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("p0", "piece"))),
                                          lambda x: x["piece"]), "").alias("seq"))
            .select(F.col("rid"), F.col("tile").cast("int"),
                    (F.col("tile") * width).cast("long").alias("start"), "seq"))


def load_fasta_genome(lines: DataFrame, tile_width: int = TILE_WIDTH) -> Genome:
    """Parse FASTA lines (file, line_no, text) into tiles and a contig table.

    rid is the 0-based rank of contigs by file name, then header line. Empty
    lines are skipped, one trailing CR is removed and bases are upper-cased;
    N and IUPAC codes are kept.
    """
    clean = _clean_lines(lines)
    hdr = _headers(clean, ["file", "h_line"])
    placed = _line_offsets(_assign_lines(clean, hdr))
    tiles = _tile(placed, tile_width)
    names = F.broadcast(hdr.select("rid", "name", "comment", "file"))
    lens = placed.groupBy("rid").agg(F.sum("n").alias("len"))
    contigs = (names.join(lens, "rid", "left")
               .withColumn("len", F.coalesce(F.col("len"), F.lit(0)).cast("long"))
               .withColumn("offset", F.coalesce(F.sum("len").over(
                   Window.orderBy("rid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("long")))
    tiles = tiles.join(F.broadcast(hdr.select("rid", "name")), "rid").select(
        "rid", "name", "tile", "start", "seq")
    return Genome(tiles=tiles, contigs=contigs)


def contig_sequences(lines: DataFrame) -> DataFrame:
    """Whole records of a small FASTA (allele exons, query contigs).

    Returns (h_line, header, seq). Only for inputs whose records are short
    (exons, assembled contigs); genomes go through `load_fasta_genome`.
    """
    clean = _clean_lines(lines)
    hdr = (_headers(clean, ["file", "h_line"])
           .join(clean.filter(F.col("text").startswith(">"))
                 .select("file", F.col("line_no").alias("h_line"),
                         F.regexp_extract("text", r"^>([^\s]*)", 1).alias("header")),
                 ["file", "h_line"]))
    body = _assign_lines(clean, hdr)
    seqs = body.groupBy("rid").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("line_no", "seq"))), lambda x: x["seq"]), "").alias("seq"))
    return (hdr.join(seqs, "rid", "left")
            .select("file", "h_line", "header", F.coalesce("seq", F.lit("")).alias("seq")))


def load_exon_sequences(exon_lines: DataFrame) -> DataFrame:
    """Allele exon FASTA (`>ALLELE_EXON`) to one row per (allele, exon).

    Lines are taken in line_id order; if an (allele, exon) header repeats the
    first record wins.
    """
    lines = exon_lines.select(F.lit("exons").alias("file"), F.col("line_id").alias("line_no"), "text")
    recs = contig_sequences(lines)
    recs = (recs.withColumn("allele", F.regexp_extract("header", r"^(.*)_[^_]*$", 1))
            .withColumn("exon", F.regexp_extract("header", r"_([^_]*)$", 1).try_cast("int"))
            .filter((F.col("allele") != "") & F.col("exon").isNotNull()))
    first = Window.partitionBy("allele", "exon").orderBy("h_line")
    return (recs.withColumn("_r", F.row_number().over(first)).filter("_r = 1")
            .select("allele", "exon", F.regexp_extract("allele", r"^([^*]*)", 1).alias("gene"), "seq"))
