"""BED gene intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_gene_regions(regions: DataFrame) -> DataFrame:
    """Clean BED intervals: gene trimmed and upper-cased, empty and repeated intervals dropped.

    Coordinates stay 0-based, half-open.
    """
    return (regions.select("rname", "start", "end", F.upper(F.regexp_replace("gene", r"^\s+|\s+$", "")).alias("gene"))
            .filter(F.col("end") > F.col("start"))
            .dropDuplicates(["rname", "start", "end", "gene"]))
