"""Jobs over a folder of tables: documents, embeddings, pages, benchmark, labels.

Every function takes (spark, data_dir) and returns a DataFrame over whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandworks.llm.contamination import contamination
from strandworks.llm.embedding_links import embedding_links
from strandworks.llm.packing import pack_documents
from strandworks.llm.phrases import mine_phrases
from strandworks.llm.pseudo_likelihood import pseudo_likelihood
from strandworks.llm.simhash import simhash_groups
from strandworks.llm.site_lines import drop_site_lines
from strandworks.llm.site_style import main_text
from strandworks.llm.toxicity import judge_toxicity
from strandworks.llm.url_filter import filter_urls
from strandworks.session import read_table

#: Hosts and starts of paths whose pages are wanted or not; the longest that fits decides.
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, without what its site repeats."""
    return main_text(read_table(spark, data_dir, "pages"))


def clean_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that over a tenth of their source's documents share."""
    return drop_site_lines(read_table(spark, data_dir, "documents"), site="source", max_share=0.1, least_pages=5)


def pack_training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in sequences of 2,048."""
    return pack_documents(read_table(spark, data_dir, "documents"), capacity=2048)


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that 13-word windows of the benchmark cover, and the items they are from.

    items_sha256 is the SHA-256 of the items' ids, sorted as strings and joined with commas.
    """
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), window=13, least_share=0.05)
    return found.select(F.col("doc_id").cast("long").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "longest")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by 3-word SimHash, up to 2 differing bits."""
    return simhash_groups(read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out from learning."""
    return judge_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of equal label with a cosine of 0.93 or more, and their groups."""
    return embedding_links(read_table(spark, data_dir, "embeddings"), threshold=0.93)


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow the URL of every page."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def score_predictability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a network trained on all documents predicts the words of each from both sides."""
    return pseudo_likelihood(read_table(spark, data_dir, "documents"))


def find_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language over all documents."""
    return mine_phrases(read_table(spark, data_dir, "documents"), least=30, top=2000)
