"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a table that is written and read again before
the next one; all but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandworks.llm.contamination import drop_contaminated
from strandworks.llm.packing import pack_documents
from strandworks.llm.simhash import drop_near_duplicates
from strandworks.llm.site_lines import drop_site_lines
from strandworks.llm.tables import Workspace
from strandworks.llm.toxicity import drop_toxic
from strandworks.session import read_table


def toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents."""
    return drop_toxic(docs, read_table(spark, data_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the lines that a source repeats on over a tenth of its documents."""
    cleaned = drop_site_lines(docs, site="source", max_share=0.1, least_pages=5)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark passages."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"), window=13, least_share=0.05)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the tokens of every document in sequences of 2,048."""
    return pack_documents(docs, capacity=2048)


STAGES = [
    ("toxicity", toxicity),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    space, docs = Workspace(spark), read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = space.save(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
