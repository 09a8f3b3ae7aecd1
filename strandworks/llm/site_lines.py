"""Lines that a site repeats on many of its pages: cookie notices, licence lines, share buttons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandworks.llm.tables import Workspace


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _key(line: Column) -> Column:
    """Identity of a line, without white space at its ends. 64 bits suffice: two lines of one site
    that share a key by accident only matter if one of them is boilerplate."""
    return F.xxhash64(F.trim(F.regexp_replace(line, r"^\s+|\s+$", "")))


def _blank(line: Column) -> Column:
    """Lines of nothing but white space, such as the carriage return that a blank line of \\r\\n text leaves."""
    return ~line.rlike(r"\S")


def _keys(text: Column) -> Column:
    written = F.filter(_lines(text), lambda x: ~_blank(x))
    return F.array_distinct(F.transform(written, _key))


def boilerplate_lines(pages: DataFrame, site: str, max_share: float, least_pages: int) -> DataFrame:
    """(site, keys): the lines on over max_share of a site's pages, and on least_pages at least.

    Pages with the same text count once, so that a page fetched again and again doesn't make its
    own lines boilerplate. The keys of a site are bounded by its lines per page over max_share.
    """
    texts = (pages.where(F.col(site).isNotNull() & F.col("text").isNotNull())
             .select(F.col(site).alias("site"), F.xxhash64("text").alias("page"), _keys(F.col("text")).alias("keys"))
             .dropDuplicates(["site", "page"]))
    space = Workspace(pages.sparkSession)
    texts = space.save(texts, "page-lines")
    totals = texts.groupBy("site").agg(F.count("*").alias("total"))
    counts = texts.select("site", F.explode("keys").alias("key")).groupBy("site", "key").agg(F.count("*").alias("n"))
    found = (counts.where(F.col("n") >= least_pages).join(totals, "site").where(F.col("n") > max_share * F.col("total"))
             .groupBy("site").agg(F.collect_list("key").alias("keys")))
    # As a table of known size it is broadcast if small; else Spark can split the pages of a large site.
    return space.save(found, "site-lines")


def drop_site_lines(pages: DataFrame, site: str = "source", max_share: float = 0.1, least_pages: int = 5) -> DataFrame:
    """Remove from every page the lines that its site repeats on over max_share of its pages.

    pages needs text and the column named by `site`; all columns are returned, with text changed and
    dropped_lines (how many lines went) added or replaced. The order of the other lines stays, blank
    lines too. A page keeps its row even if no line is left; then text is empty. Null texts stay null,
    and pages without a site are left as they are.
    """
    found = boilerplate_lines(pages, site, max_share, least_pages).withColumnRenamed("site", "_of")
    rows = pages.drop("dropped_lines").select(F.struct("*").alias("row")).join(found, F.col(f"row.{site}") == F.col("_of"), "left")
    text = F.col("row.text")
    rows = rows.select("row", F.when(text.isNotNull() & F.col("keys").isNotNull(), F.array_intersect(_keys(text), "keys")).alias("bad"))
    kept = F.filter(_lines(text), lambda x: _blank(x) | ~F.array_contains("bad", _key(x)))
    rows = rows.select("row", F.when(F.size("bad") > 0, kept).alias("kept"))
    return rows.select(
        F.col("row").withField("text", F.when(F.col("kept").isNotNull(), F.array_join("kept", "\n")).otherwise(text)).alias("row"),
        F.when(F.col("kept").isNotNull(), F.size(_lines(text)) - F.size("kept")).otherwise(0).alias("dropped_lines"),
    ).select("row.*", "dropped_lines")
