"""Jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

These wire the loaders of `inputs` to the operators, with the defaults a
user of the command-line aligner would get. They are what a scheduler or a
notebook calls; every one reads the whole tables of the folder. Jobs with
an `out` argument also write their tables or files below that folder, or
below a new one in the checkpoint folder if it is left out.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import alignments as A
from ..operators import alt as ALT
from ..operators import alt_correction as AC
from ..operators import coverage as C
from ..operators import genome as G
from ..operators import merging as M
from ..operators import pairing as P
from ..operators import reads as R
from ..operators import seeds as S
from ..operators import typing as T
from ..session import cut_lineage, scratch_path
from ..sources.files import write_text_files
from ..sources import ingest as ING
from ..sources import sam as SAM
from ..sources.qualities import attach_qualities as join_qualities
from .inputs import Inputs

DEFAULT_READ_GROUP = "@RG\tID:RG-default\tSM:sample"


def _folder(spark: SparkSession, out: str | None, name: str) -> str:
    return f"{out.rstrip('/')}/{name}" if out else scratch_path(spark, name)


def _table(rows: DataFrame, out: str | None, name: str) -> DataFrame:
    """Write rows as a table of that name and read it back."""
    path = _folder(rows.sparkSession, out, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


# Sources ---------------------------------------------------------------

def load_fastq(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Complete FASTQ records of every file, keyed by (file, rec_no).

    Incomplete ones go to the table incomplete-records, with a reason; records-per-file counts both.
    """
    load = Inputs(spark, data_dir).fastq
    rejects = _table(load.rejects, out, "incomplete-records")
    kept = load.records.groupBy("file").agg(F.count(F.lit(1)).alias("kept"))
    counts = kept.join(rejects.groupBy("file").agg(F.count(F.lit(1)).alias("rejected")), "file", "full")
    _table(counts.na.fill(0), out, "records-per-file")
    return load.records.select("file", "rec_no", "name", "comment", "seq", "qual")


def load_fasta_genome(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Genome tiles of 10,000 bases, written as the table genome."""
    return _table(Inputs(spark, data_dir).genome.tiles, out, "genome")


def load_sam_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed alignment rows."""
    return Inputs(spark, data_dir).sam


def load_alt_map(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One row per ALT contig; malformed lines go to the table malformed-lines."""
    load = Inputs(spark, data_dir).alt
    _table(load.rejects, out, "malformed-lines")
    return load.alt_map


def load_gene_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean gene intervals."""
    return Inputs(spark, data_dir).regions


def load_exon_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allele exon sequences."""
    return Inputs(spark, data_dir).exons


def ingest_fastq_incremental(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load run-sheet files into a reads table (resumable) and return the table."""
    inp = Inputs(spark, data_dir)
    table_dir = table_dir or scratch_path(spark, "reads-table")
    ING.ingest_fastq_incremental(spark, inp.table("fastq_lines"), inp.run_sheet, table_dir)
    return ING.read_ingested(spark, table_dir)


def write_sam_shards(spark: SparkSession, data_dir: str, n_shards: int = 4,
                     rg_line: str = DEFAULT_READ_GROUP, out: str | None = None) -> DataFrame:
    """Lines of n self-contained SAM shards, written to sam-shards/<shard>.sam."""
    inp = Inputs(spark, data_dir)
    lines = cut_lineage(SAM.sam_shard_lines(inp.table("sam_records"), inp.genome.contigs, inp.alt.alt_map, n_shards, rg_line))
    write_text_files(lines, _folder(spark, out, "sam-shards"), F.concat(F.col("shard").cast("string"), F.lit(".sam")), "line_no")
    return lines


def merge_sam_shards(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Lines of one merged SAM text, written to merged-sam/all.sam."""
    inp = Inputs(spark, data_dir)
    lines = cut_lineage(SAM.merged_sam_lines(inp.table("sam_records"), inp.genome.contigs, inp.alt.alt_map))
    write_text_files(lines, _folder(spark, out, "merged-sam"), F.lit("all.sam"), "line_no")
    return lines


def write_fastq_reads(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Interleaved FASTQ lines per sample, written to fastq-reads/<sample>.fastq."""
    inp = Inputs(spark, data_dir)
    lines = cut_lineage(R.write_fastq_reads(inp.records, _units(inp)))
    write_text_files(lines, _folder(spark, out, "fastq-reads"), _file_name("sample", ".fastq"), "line_no")
    return lines


def _file_name(column: str, ending: str) -> F.Column:
    """A value as a file's name, with signs that have a meaning in paths encoded; null is _none."""
    return F.concat(F.coalesce(F.url_encode(F.col(column).cast("string")), F.lit("_none")), F.lit(ending))


# Genome ------------------------------------------------------------------

def ambiguous_runs(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Runs of one non-ACGT character, written as the table holes."""
    return _table(G.ambiguous_runs(Inputs(spark, data_dir).genome.tiles), out, "holes")


def contig_catalog(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Contig lengths, offsets, ambiguity counts and ALT flags, written as the table contigs."""
    inp = Inputs(spark, data_dir)
    return _table(G.contig_catalog(inp.genome, G.ambiguous_runs(inp.genome.tiles), inp.alt.alt_map), out, "contigs")


def compose_genome(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Primary, allele and decoy contigs without ALT contigs; their tiles are written as the table composed-genome."""
    genome = Inputs(spark, data_dir).genome
    composed = G.compose_genome(genome)
    _table(G.composed_tiles(genome, composed), out, "composed-genome")
    return composed.drop("rid")


def fetch_region_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genome text under each gene interval."""
    inp = Inputs(spark, data_dir)
    return G.fetch_region_sequences(inp.regions, inp.genome)


def count_ambiguous_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ambiguous bases under each placed alignment."""
    inp = Inputs(spark, data_dir)
    return G.count_ambiguous_bases(inp.sam, G.ambiguous_runs(inp.genome.tiles), inp.genome)


def build_seed_index(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Canonical 19-mer occurrences of the genome, written as the table seed-index; kmer-counts has how often each occurs."""
    index = _table(S.build_seed_index(Inputs(spark, data_dir).genome.tiles)[0], out, "seed-index")
    _table(index.groupBy("kmer").agg(F.count(F.lit(1)).alias("occ")), out, "kmer-counts")
    return index


def kmer_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct 19-mers per occurrence count."""
    return S.kmer_spectrum(S.build_seed_index(Inputs(spark, data_dir).genome.tiles)[1])


def approx_distinct_kmers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct 19-mers per genome file."""
    g = Inputs(spark, data_dir).genome
    return S.approx_distinct_kmers(g.tiles, g.contigs)


# Reads -------------------------------------------------------------------

def normalize_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).reads.select("file", "rec_no", "name", "seq", "qual")


def filter_reads(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each read's rejection reason; rejected reads go to the table rejected-reads, their numbers to reads-per-reason."""
    found = cut_lineage(R.filter_reads(Inputs(spark, data_dir).reads))
    _table(found.filter("reason is not null"), out, "rejected-reads")
    _table(found.groupBy("file", "reason").agg(F.count(F.lit(1)).alias("reads")), out, "reads-per-reason")
    return found


def extract_barcodes(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    inp = Inputs(spark, data_dir)
    pairs = R.pair_mate_files(inp.reads, inp.run_sheet)[0]
    return R.extract_barcodes(inp.reads, pairs, inp.run_sheet, n)


def trim_quality_tails(spark: SparkSession, data_dir: str, q: int = 0, out: str | None = None) -> DataFrame:
    """Reads without their poor tails; the table trimmed-share has the bases trimmed of all bases."""
    trimmed = cut_lineage(R.trim_quality_tails(Inputs(spark, data_dir).reads, q))
    _table(R.trimmed_share(trimmed), out, "trimmed-share")
    return trimmed


def trim_adapters(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.trim_adapters(Inputs(spark, data_dir).reads)


def pair_mate_files(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Pairs of equal names; others go to the table mismatched-pairs, records without a partner to orphans."""
    inp = Inputs(spark, data_dir)
    pairs, mismatched, orphans = R.pair_mate_files(inp.reads, inp.run_sheet)
    _table(mismatched, out, "mismatched-pairs")
    _table(orphans, out, "orphans")
    return pairs


def classify_interleaved(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return R.classify_interleaved(inp.reads, inp.run_sheet)


def attach_qualities(spark: SparkSession, data_dir: str) -> DataFrame:
    """FASTA reads joined with their numeric qualities."""
    inp = Inputs(spark, data_dir)
    return join_qualities(inp.table("fasta_read_lines"), inp.table("fasta_qual_lines"))


def merge_overlapping_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mates of the paired files merged into one read where they overlap."""
    inp = Inputs(spark, data_dir)
    return M.merge_overlapping_pairs(R.pair_mate_files(inp.reads, inp.run_sheet)[0])


def _units(inp: Inputs) -> DataFrame:
    pairs = R.pair_mate_files(inp.reads, inp.run_sheet)[0]
    inter = R.classify_interleaved(inp.reads, inp.run_sheet)
    return R.read_units(inp.reads, pairs, inter, inp.run_sheet)


def shard_reads(spark: SparkSession, data_dir: str, n: int = 4, ordered: bool = True, out: str | None = None) -> DataFrame:
    """Each read's shard; the reads are written to read-shards/<shard>.fastq, mates adjacent."""
    inp = Inputs(spark, data_dir)
    units = cut_lineage(_units(inp))
    shards = cut_lineage(R.shard_reads(units, n, ordered))
    reads = inp.reads.drop("sample").join(shards.withColumnRenamed("shard", "sample"), ["file", "rec_no"])
    write_text_files(R.write_fastq_reads(reads, units), _folder(spark, out, "read-shards"), _file_name("sample", ".fastq"), "line_no")
    return shards


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return R.run_summary(inp.fastq.rejects, inp.fastq.records, R.filter_reads(inp.reads),
                         R.trim_adapters(inp.reads), inp.table("fastq_lines"))


# Alignment tables ----------------------------------------------------------

def alignment_metrics(spark, data_dir):
    return A.alignment_metrics(Inputs(spark, data_dir).sam)


def mapping_quality(spark, data_dir):
    return A.mapping_quality(Inputs(spark, data_dir).sam)


def mark_primary(spark, data_dir):
    return A.mark_primary(Inputs(spark, data_dir).sam)


def collect_alt_hits(spark, data_dir):
    return A.collect_alt_hits(Inputs(spark, data_dir).sam)


def collect_split_hits(spark, data_dir):
    return A.collect_split_hits(Inputs(spark, data_dir).sam)


def expand_alt_hits(spark, data_dir):
    return A.expand_alt_hits(Inputs(spark, data_dir).sam)


def attach_mates(spark, data_dir):
    return A.attach_mates(Inputs(spark, data_dir).sam)


def mark_duplicates(spark, data_dir, out=None):
    """Alignments with their duplicate flag, written as the table marked-alignments."""
    return _table(A.mark_duplicates(Inputs(spark, data_dir).sam), out, "marked-alignments")


def duplicate_rate_by_library(spark, data_dir):
    return A.duplicate_rate_by_library(Inputs(spark, data_dir).sam)


def mapping_summary(spark, data_dir):
    return A.mapping_summary(Inputs(spark, data_dir).sam)


def sort_alignments(spark, data_dir, out=None):
    """Alignments by coordinate, written as the table sorted-alignments."""
    inp = Inputs(spark, data_dir)
    return _table(A.sort_alignments(inp.sam, inp.genome.contigs), out, "sorted-alignments")


def overlap_regions(spark, data_dir):
    inp = Inputs(spark, data_dir)
    return A.overlap_regions(inp.sam, inp.regions)


def alignments_to_reads(spark, data_dir):
    return A.alignments_to_reads(Inputs(spark, data_dir).sam)


def extract_unmapped_reads(spark, data_dir):
    return A.extract_unmapped_reads(Inputs(spark, data_dir).sam)


def insert_size_stats(spark, data_dir):
    return P.insert_size_stats(Inputs(spark, data_dir).sam)


def insert_size_stats_short(spark, data_dir):
    inp = Inputs(spark, data_dir)
    return P.insert_size_stats_short(inp.sam, inp.genome_length())


def discordant_pairs(spark, data_dir):
    return P.discordant_pairs(Inputs(spark, data_dir).sam)


def approx_insert_quantiles(spark, data_dir):
    return P.approx_insert_quantiles(Inputs(spark, data_dir).sam)


def lift_alt_hits(spark, data_dir):
    inp = Inputs(spark, data_dir)
    return ALT.lift_alt_hits(inp.sam, inp.alt.alt_map)


def bin_reads_by_gene(spark, data_dir, out=None):
    """Reads near each typed gene, written to gene-reads/<gene>.fastq."""
    inp = Inputs(spark, data_dir)
    bins = cut_lineage(ALT.bin_reads_by_gene(inp.sam, inp.alt.alt_map))
    reads = A.alignments_to_reads(inp.sam).select("qname", "mate", "seq", "qual").join(bins, ["qname", "mate"])
    name = F.concat("qname", F.when(F.col("mate") > 0, F.concat(F.lit("/"), F.col("mate").cast("string"))).otherwise(F.lit("")))
    text = F.when(F.col("qual").isNull(), F.concat(F.lit(">"), name, F.lit("\n"), "seq")).otherwise(F.concat(F.lit("@"), name, F.lit("\n"), "seq", F.lit("\n+\n"), "qual"))
    write_text_files(reads.filter("seq is not null").withColumn("text", text), _folder(spark, out, "gene-reads"), _file_name("gene", ".fastq"), "qname", "mate")
    return bins


def genome_depth(spark, data_dir):
    """Stretches of equal read depth."""
    return C.genome_depth(Inputs(spark, data_dir).sam)


def variant_sites(spark, data_dir):
    """Genome positions where reads differ from the genome."""
    inp = Inputs(spark, data_dir)
    return C.variant_sites(inp.sam, inp.genome.tiles)


def regroup_alt_hits(spark, data_dir):
    """Rows of the ALT-aware run with regrouped hits, new qualities and added ALT rows."""
    inp = Inputs(spark, data_dir)
    return AC.regroup_alt_hits(inp.table("alt_records"), inp.alt.alt_map)


def correct_alt_alignments(spark, data_dir):
    """Rows of the ALT-aware run after the whole correction."""
    inp = Inputs(spark, data_dir)
    return AC.correct_alt_alignments(inp.table("alt_records"), inp.alt.alt_map)


def primary_exons(spark, data_dir):
    return T.primary_exons(Inputs(spark, data_dir).exons)


# Exact matching --------------------------------------------------------------

def _index(inp: Inputs):
    return S.build_seed_index(inp.genome.tiles)[0]


def exact_matches(spark, data_dir, k: int = 19):
    inp = Inputs(spark, data_dir)
    return S.exact_matches(inp.reads, S.build_seed_index(inp.genome.tiles, k)[0], k)


def find_smems(spark, data_dir):
    inp = Inputs(spark, data_dir)
    return S.find_smems(S.exact_matches(inp.reads, _index(inp)))


def cap_seed_hits(spark, data_dir):
    inp = Inputs(spark, data_dir)
    matches = S.exact_matches(inp.reads, S.build_seed_index(cut_lineage(inp.genome.tiles))[0])
    return S.cap_seed_hits(cut_lineage(matches))  # read once to count loci and again to number them


def repeat_fraction(spark, data_dir):
    inp = Inputs(spark, data_dir)
    return S.repeat_fraction(inp.reads, S.find_smems(S.exact_matches(inp.reads, _index(inp))))


def locate_exact_reads(spark, data_dir):
    inp = Inputs(spark, data_dir)
    return S.locate_exact_reads(inp.reads, inp.genome.tiles, _index(inp))


# Alignment -----------------------------------------------------------------

def _kept_reads(inp: Inputs) -> DataFrame:
    """Normalised reads that pass the instrument and quality-length checks."""
    keep = R.filter_reads(inp.reads).filter("keep").select("file", "rec_no")
    return inp.reads.join(keep, ["file", "rec_no"])


def align_single_reads(spark, data_dir):
    """Align every read of the run sheet as a single read with the local aligner (SAM rows)."""
    from .align import align_reads
    inp = Inputs(spark, data_dir)
    g = inp.genome
    tiles = cut_lineage(g.tiles)
    return align_reads(_kept_reads(inp), tiles, g.contigs)


# Streams ---------------------------------------------------------------------

def read_qc_stream(spark, data_dir):
    """Per-file read counts kept by a stream over the FASTQ lines of the folder."""
    from ..streaming.monitors import read_qc_stream as run
    return run(spark, data_dir, Inputs(spark, data_dir).run_sheet, scratch_path(spark, "read-qc-stream"))


def mapping_summary_stream(spark, data_dir):
    """Per-read-group alignment counts kept by a stream over the SAM records of the folder."""
    from ..streaming.monitors import mapping_summary_stream as run
    return run(spark, data_dir, scratch_path(spark, "mapping-summary-stream"))


def insert_size_stream(spark, data_dir):
    """Insert-size statistics kept by a stream over the SAM records of the folder."""
    from ..streaming.monitors import insert_size_stream as run
    return run(spark, data_dir, scratch_path(spark, "insert-size-stream"))


def align_paired_reads(spark, data_dir):
    """Align mate pairs (paired files and interleaved files) with insert-size-aware pairing (SAM rows)."""
    from .pairs import align_pairs, paired_units
    inp = Inputs(spark, data_dir)
    units = paired_units(R.pair_mate_files(inp.reads, inp.run_sheet)[0],
                         R.classify_interleaved(inp.reads, inp.run_sheet), inp.run_sheet)
    units = cut_lineage(units)
    # Reads of these files without a mate are aligned alone.
    files = inp.run_sheet.filter("layout in ('paired', 'interleaved')").select("file")
    reads = _kept_reads(inp).join(F.broadcast(files), "file", "left_semi")
    return align_pairs(reads, units, *inp.save_genome())


# Aligner steps -----------------------------------------------------------------

def _aligner_inputs(spark, data_dir):
    from .align import AlignOptions, seed_index
    inp = Inputs(spark, data_dir)
    opts = AlignOptions()
    tiles = cut_lineage(inp.genome.tiles)
    reads = cut_lineage(_kept_reads(inp).select("file", "rec_no", "name", "seq", "qual", "read_group"))
    index = cut_lineage(seed_index(tiles, opts))
    return inp, opts, tiles, reads, index


def chain_seeds(spark, data_dir):
    """Chains of collinear seeds per read, with weights (read coverage)."""
    from .align import chain_seeds as chain, find_seeds
    _, opts, _, reads, index = _aligner_inputs(spark, data_dir)
    return chain(reads, find_seeds(reads, index, opts)[0], opts)


def filter_chains(spark, data_dir):
    """Chains that are not overshadowed by a much heavier chain of the same read."""
    from .align import chain_seeds as chain, filter_chains as keep, find_seeds
    _, opts, _, reads, index = _aligner_inputs(spark, data_dir)
    return keep(chain(reads, find_seeds(reads, index, opts)[0], opts), opts)


def extend_chains(spark, data_dir):
    """Local hits from banded affine-gap extension of each kept chain."""
    from .align import chain_seeds as chain, extend_chains as extend, filter_chains as keep, find_seeds
    inp, opts, tiles, reads, index = _aligner_inputs(spark, data_dir)
    chains = cut_lineage(keep(chain(reads, find_seeds(reads, index, opts)[0], opts), opts))
    return extend(reads, chains, tiles, inp.genome.contigs, opts)


def dedup_hits(spark, data_dir):
    """Local hits without near-identical ones of the same read."""
    from .align import dedup_hits as dedup
    return dedup(extend_chains(spark, data_dir))


def patch_hits(spark, data_dir):
    """Local hits, with neighbours fused across gaps that are too long for one chain."""
    from .align import chain_seeds as chain, dedup_hits as dedup, extend_chains as extend, filter_chains as keep, find_seeds, patch_hits as patch
    inp, opts, tiles, reads, index = _aligner_inputs(spark, data_dir)
    chains = cut_lineage(keep(chain(reads, find_seeds(reads, index, opts)[0], opts), opts))
    hits = cut_lineage(dedup(extend(reads, chains, tiles, inp.genome.contigs, opts)))
    return patch(reads, hits, tiles, inp.genome.contigs, opts)


def select_reportable(spark, data_dir):
    """Reported rows of the aligner: main and supplementary hits at or above the minimum score,
    and one unmapped row for each read without such a hit."""
    return align_single_reads(spark, data_dir).filter(F.col("role") != "secondary")


def describe_edits(spark, data_dir):
    """CIGAR, edit distance and mismatch string of every reported hit."""
    rows = align_single_reads(spark, data_dir).filter(F.col("role").isin("main", "supplementary"))
    return rows.select("file", "rec_no", "qname", "rname", "pos", "cigar",
                       F.regexp_extract("tags", r"NM:i:(\d+)", 1).cast("int").alias("nm"),
                       F.regexp_extract("tags", r"MD:Z:([^\t]*)", 1).alias("md"))


def pair_hits(spark, data_dir):
    """Best insert-consistent pair of hits per read pair and whether it is a proper pair."""
    from .align import AlignOptions, align_hits
    from .pairs import _hits_with_units, _insert_stats, pair_hits as best_pairs, paired_units
    inp = Inputs(spark, data_dir)
    opts = AlignOptions()
    units = cut_lineage(paired_units(R.pair_mate_files(inp.reads, inp.run_sheet)[0],
                                     R.classify_interleaved(inp.reads, inp.run_sheet), inp.run_sheet))
    reads = _kept_reads(inp).join(units.select("file", "rec_no"), ["file", "rec_no"], "left_semi")
    reads, ranked = align_hits(reads, cut_lineage(inp.genome.tiles), opts, contigs=inp.genome.contigs)
    h = cut_lineage(_hits_with_units(ranked, units, reads, opts))
    return best_pairs(h, cut_lineage(_insert_stats(h)), opts)


# Allele typing ---------------------------------------------------------------

def align_contigs_to_exons(spark, data_dir):
    """All hits of the allele exons on the assembled sample contigs."""
    from .align import AlignOptions, align_hits
    inp = Inputs(spark, data_dir)
    return T.align_contigs_to_exons(inp.exons, inp.table("sample_contigs"), align_hits, AlignOptions())


def select_typing_contigs(spark, data_dir):
    """Sample contigs whose unambiguous genome hit covers a gene exon."""
    from .align import align_reads
    inp = Inputs(spark, data_dir)
    contigs = inp.table("sample_contigs").select(
        F.col("sample").alias("file"), F.col("contig_id").alias("rec_no"), "name", F.upper("seq").alias("seq"),
        F.lit(None).cast("string").alias("qual"), F.lit(None).cast("string").alias("read_group"))
    rows = align_reads(contigs, *inp.save_genome())
    return T.select_typing_contigs(rows, inp.regions)


def perfect_alleles(spark, data_dir):
    """Alleles whose primary exons are wholly matched without errors on a sample's contigs."""
    hits = cut_lineage(align_contigs_to_exons(spark, data_dir))
    return T.perfect_alleles(hits, T.primary_exons(Inputs(spark, data_dir).exons))


def _genotype_scores(exons, contigs):
    from .align import AlignOptions, align_hits
    hits = cut_lineage(T.align_contigs_to_exons(exons, contigs, align_hits, AlignOptions()))
    return T.score_genotypes(hits, T.primary_exons(exons))


def score_genotypes(spark, data_dir):
    """Edits that each allele pair leaves unexplained on the contigs of each sample."""
    inp = Inputs(spark, data_dir)
    return _genotype_scores(inp.exons, inp.table("sample_contigs"))


def rank_genotypes(spark, data_dir):
    """Likely genotypes of each sample and gene, best first."""
    return T.rank_genotypes(score_genotypes(spark, data_dir))


def type_hla_genotypes(spark, data_dir):
    """The best genotype of each sample and gene, from contigs that belong to the typed genes."""
    inp = Inputs(spark, data_dir)
    chosen = cut_lineage(select_typing_contigs(spark, data_dir).select("contig_id").distinct())
    contigs = inp.table("sample_contigs").join(chosen, "contig_id", "left_semi")
    return T.rank_genotypes(_genotype_scores(inp.exons, contigs)).filter("rank = 1").drop("rank")


# Aligner presets ---------------------------------------------------------------

def _long_reads(inp: Inputs) -> DataFrame:
    long_files = inp.run_sheet.filter(F.col("platform") == "LONGREAD").select("file")
    return _kept_reads(inp).join(F.broadcast(long_files), "file", "left_semi")


def align_long_reads_preset(spark, data_dir):
    """Long noisy reads with the local aligner under the long-read preset.

    Shorter seeds (k 17), mismatch 1, gap cost 1 + g and no clipping
    penalty, as for single-molecule reads.
    """
    from ..functions.dp import Scoring
    from .align import AlignOptions, align_reads
    inp = Inputs(spark, data_dir)
    opts = AlignOptions(k=17, scoring=Scoring(match=1, mismatch=1, gap_open=1, gap_extend=1, clip=0, band=100))
    return align_reads(_long_reads(inp), *inp.save_genome(), opts)


def align_long_single(spark, data_dir):
    """Long reads with the long-read scoring: match 1, mismatch 3, gap cost 5 + 2g; both strands searched."""
    from ..functions.dp import Scoring
    from .align import AlignOptions, align_reads
    inp = Inputs(spark, data_dir)
    opts = AlignOptions(scoring=Scoring(match=1, mismatch=3, gap_open=5, gap_extend=2, clip=5, band=100))
    return align_reads(_long_reads(inp), *inp.save_genome(), opts)


# Short reads, end to end -----------------------------------------------------------

def _short_reads(inp: Inputs) -> DataFrame:
    inp.save_reads()
    short_files = inp.run_sheet.filter(F.col("platform") != "LONGREAD").select("file")
    return _kept_reads(inp).join(F.broadcast(short_files), "file", "left_semi")


def bounded_search(spark, data_dir):
    """All whole-read placements of short reads within the edit budget of their length."""
    from .short import bounded_hits
    inp = Inputs(spark, data_dir)
    return bounded_hits(_short_reads(inp), *inp.save_genome())[1]


def best_edit_hit(spark, data_dir):
    """Best whole-read placement per short read with counts of tied (x0) and worse (x1) loci."""
    from .short import best_edit_hit as best, bounded_hits
    inp = Inputs(spark, data_dir)
    return best(bounded_hits(_short_reads(inp), *inp.save_genome())[1])


def align_short_single(spark, data_dir):
    """Short single reads aligned end to end with backtrack-style MAPQ and tags (SAM rows)."""
    from .short import align_short
    inp = Inputs(spark, data_dir)
    return align_short(_short_reads(inp), *inp.save_genome())


# Full runs ---------------------------------------------------------------------------

def remap_and_finish(spark, data_dir):
    """Remap earlier alignments: restore reads, trim adapters, align as pairs, mark duplicates, sort.

    Reads come from the primary rows of the folder's SAM records (original
    strand restored); mates are paired by name, and reads that aren't mates are
    aligned alone. A read loses the adapter that the run sheet names for its read
    group. The result is the sorted alignment table with duplicate flags and a
    coordinate rank.
    """
    from ..sources.sam import load_sam_records
    from .pairs import align_pairs
    inp = Inputs(spark, data_dir)
    adapters = inp.run_sheet.groupBy("read_group").agg(F.min("adapter").alias("adapter"))
    reads = (A.alignments_to_reads(inp.sam).join(F.broadcast(adapters), "read_group", "left")
             .select(F.lit("sam").alias("file"), F.monotonically_increasing_id().alias("rec_no"), F.col("qname").alias("name"),
                     F.regexp_replace(F.upper("seq"), "[^ACGT]", "N").alias("seq"), "qual", "read_group", "mate", "adapter"))
    reads = cut_lineage(reads)  # the numbers hold from here on
    trimmed = R.trim_adapters(reads).join(reads.select("file", "rec_no", "name", "read_group"), ["file", "rec_no"])
    units = reads.filter("mate > 0").select("file", "rec_no", F.col("name").alias("unit_file"), F.lit(0).alias("unit_rec"), F.col("mate").cast("int"))
    rows = align_pairs(trimmed.select("file", "rec_no", "name", "seq", "qual", "read_group"), cut_lineage(units),
                       *inp.save_genome())
    typed = cut_lineage(load_sam_records(rows.drop("rec_no", "role")))
    dups = A.mark_duplicates(typed).select("qname", F.col("flag").alias("dup_flag"), "mate")
    marked = (typed.withColumn("mate", F.when(F.col("flag").bitwiseAND(64) > 0, 1)
                               .when(F.col("flag").bitwiseAND(128) > 0, 2).otherwise(0))
              .join(dups, ["qname", "mate"], "left")
              .withColumn("flag", F.when(A.is_primary_row() & F.col("dup_flag").isNotNull(), F.col("dup_flag"))
                          .otherwise(F.col("flag")))
              .drop("dup_flag", "mate"))
    ranked = A.sort_alignments(marked, inp.genome.contigs)
    return ranked


def align_reads_stream(spark, data_dir):
    """SAM rows of FASTQ files aligned as they arrive in the folder (a stream of files)."""
    from ..streaming.monitors import align_reads_stream as run
    inp = Inputs(spark, data_dir)
    return run(spark, data_dir, inp.run_sheet, *inp.save_genome(),
               scratch_path(spark, "align-stream"))


def rescue_mates(spark, data_dir):
    """Hits of mates found only by searching the insert-size window next to their partner's hit."""
    from .align import AlignOptions, align_hits
    from .pairs import _hits_with_units, _insert_stats, paired_units, rescue_mates as rescue
    inp = Inputs(spark, data_dir)
    opts = AlignOptions()
    units = cut_lineage(paired_units(R.pair_mate_files(inp.reads, inp.run_sheet)[0],
                                     R.classify_interleaved(inp.reads, inp.run_sheet), inp.run_sheet))
    reads = _kept_reads(inp).join(units.select("file", "rec_no"), ["file", "rec_no"], "left_semi")
    tiles = cut_lineage(inp.genome.tiles)
    reads, ranked = align_hits(reads, tiles, opts, contigs=inp.genome.contigs)
    h = cut_lineage(_hits_with_units(ranked, units, reads, opts))
    return rescue(h, reads, units, cut_lineage(_insert_stats(h)), tiles, inp.genome.contigs, opts)


def read_match_lengths(spark, data_dir):
    """Histogram over read bases of the longest exact genome match covering each base (capped at 255)."""
    inp = Inputs(spark, data_dir)
    return S.read_match_lengths(cut_lineage(inp.reads.select("file", "rec_no", "seq")), cut_lineage(inp.genome.tiles))


def _short_mates(inp: Inputs) -> tuple[DataFrame, DataFrame]:
    """Short reads, and the pairs that some of them belong to."""
    from .pairs import paired_units
    reads = _short_reads(inp)
    units = paired_units(R.pair_mate_files(inp.reads, inp.run_sheet)[0], R.classify_interleaved(inp.reads, inp.run_sheet), inp.run_sheet)
    return reads, cut_lineage(units.join(reads.select("file", "rec_no"), ["file", "rec_no"], "left_semi"))


def pair_edit_hits(spark, data_dir):
    """Best whole-read placement of each mate in view of its partner, with pair-aware mapping quality."""
    from .short import pair_short_hits
    inp = Inputs(spark, data_dir)
    reads, units = _short_mates(inp)
    mates = reads.join(units.select("file", "rec_no"), ["file", "rec_no"], "left_semi")
    return pair_short_hits(mates, units, *inp.save_genome())[1]


def align_short_pairs(spark, data_dir):
    """Short reads aligned end to end within their edit budget (SAM rows); mates are paired, and rescued
    or moved to where their partner says."""
    from .short import align_short_pairs as run
    inp = Inputs(spark, data_dir)
    return run(*_short_mates(inp), *inp.save_genome())


# Repeats ---------------------------------------------------------------------------

def genome_self_match_lengths(spark, data_dir):
    """Histogram over genome bases of the longest repeated text through each base (capped at 255)."""
    from ..operators.self_matches import genome_self_match_lengths as run
    return run(cut_lineage(Inputs(spark, data_dir).genome.tiles))


def reseed_smems(spark, data_dir):
    """Shorter, more frequent seeds inside the reads' long matches and along the reads."""
    from ..operators.reseeding import reseed_smems as run
    inp = Inputs(spark, data_dir)
    matches = cut_lineage(S.exact_matches(inp.reads, S.build_seed_index(cut_lineage(inp.genome.tiles))[0]))
    return run(matches, S.find_smems(matches, max_loci=0))
