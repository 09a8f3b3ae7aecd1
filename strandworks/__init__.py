"""strandworks: DNA read alignment and alignment-table processing on Spark.

Reads, genomes, seed indexes and alignments are DataFrames; every job is a
lazy DataFrame plan of joins, windows and aggregates.
"""

__version__ = "0.1.0"
