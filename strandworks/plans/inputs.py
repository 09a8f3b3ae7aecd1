"""Loading the standard inputs of a run from one data folder.

A data folder holds Parquet tables: `genome_lines`, `alt_map_lines`,
`gene_regions`, `exon_lines` (the reference, fixed size), and `run_sheet`,
`fastq_lines`, `sam_records`, `sample_contigs` (growing with the runs).
Every loader is lazy; nothing is read until a job runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators.reads import normalize_reads
from ..session import broadcast_by_measured_size, cut_lineage, read_table
from ..sources.bed import load_gene_regions
from ..sources.fasta import Genome, load_exon_sequences, load_fasta_genome
from ..sources.fastq import FastqLoad, load_fastq, with_run_sheet
from ..sources.sam import AltMapLoad, load_alt_map, load_sam_records


class Inputs:
    """Lazily loaded tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        broadcast_by_measured_size(spark)
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def genome(self) -> Genome:
        return load_fasta_genome(self.table("genome_lines"))

    @cached_property
    def alt(self) -> AltMapLoad:
        return load_alt_map(self.table("alt_map_lines"))

    @cached_property
    def regions(self) -> DataFrame:
        return load_gene_regions(self.table("gene_regions"))

    @cached_property
    def exons(self) -> DataFrame:
        return load_exon_sequences(self.table("exon_lines"))

    @cached_property
    def run_sheet(self) -> DataFrame:
        return self.table("run_sheet")

    @cached_property
    def fastq(self) -> FastqLoad:
        return load_fastq(self.table("fastq_lines"))

    @cached_property
    def records(self) -> DataFrame:
        """Complete FASTQ records of run-sheet files with their run attributes."""
        return with_run_sheet(self.fastq.records, self.run_sheet)

    @cached_property
    def reads(self) -> DataFrame:
        """Normalised reads (names without /1 /2, ACGTN bases, Phred+33)."""
        return normalize_reads(self.records)

    @cached_property
    def sam(self) -> DataFrame:
        return load_sam_records(self.table("sam_records"))

    def save_reads(self) -> None:
        """Checkpoint the reads, so that plans with many steps don't hold the parsing of their text in each."""
        self.reads = cut_lineage(self.reads)

    def save_genome(self) -> tuple[DataFrame, DataFrame]:
        """(tiles, contigs) of the genome, checkpointed for the same reason."""
        return cut_lineage(self.genome.tiles), cut_lineage(self.genome.contigs)

    def genome_length(self) -> int:
        """Total genome length (one scalar from a global aggregate)."""
        row = self.genome.contigs.agg({"len": "sum"}).first()
        return int(row[0] or 0)
