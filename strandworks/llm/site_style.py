"""Main text of web pages, with a style tree of each site.

The pages of a host are merged into one tree, whose nodes are elements with the same tags and classes from
the root down. A node whose text repeats from page to page, and whose children look the same everywhere,
has low entropy and so a low importance; such branches are templates and are cut from every page. All
blocks count for the tree. The names of elements then remove what varies too much to be told from
content, such as adverts and readers' comments, and all such parts of sites with few pages.
(After Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining".)
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandworks.llm.html_blocks import Page, read_page
from strandworks.llm.tables import Workspace
from strandworks.llm.words import by_size

BLOCKS = pa.list_(pa.struct([("element", pa.int32()), ("text", pa.string()), ("main", pa.bool_())]))
TEXTS = pa.list_(pa.struct([("node", pa.int64()), ("value", pa.int64()), ("inside", pa.bool_()), ("first", pa.int32())]))
LOOKS = pa.list_(pa.struct([("node", pa.int64()), ("value", pa.int64())]))
#: How much the looks of an element count as it has more of them: 1 - DAMPING ** looks.
DAMPING = 0.9


def _node_texts(page: Page) -> list[dict]:
    """Different texts of each node of a page; `first` is 1 once for each node."""
    inside: dict[tuple[int, int], bool] = {}
    for node, text, main in zip(page.nodes, page.texts, page.inside):
        if text:
            inside[node, text] = inside.get((node, text), False) or main
    seen: set[int] = set()
    rows = []
    for (node, text), main in inside.items():
        rows.append({"node": node, "value": text, "inside": main, "first": int(node not in seen)})
        seen.add(node)
    return rows


def page_blocks(pages: DataFrame) -> DataFrame:
    """(page_id, url, blocks, nodes, parents, texts, looks, main, host) of every page; main is a hash of its main text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 2):
            read = [read_page(page.as_py()) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1),
                pa.array([[{"element": at, "text": text, "main": main} for at, text, main in p.blocks] for p in read], BLOCKS),
                pa.array([p.nodes for p in read], pa.list_(pa.int64())), pa.array([p.parents for p in read], pa.list_(pa.int32())),
                pa.array([_node_texts(p) for p in read], TEXTS),
                pa.array([[{"node": n, "value": v} for n, v in {(n, v) for n, v, t in zip(p.nodes, p.looks, p.texts) if t}] for p in read], LOOKS),
            ], ["page_id", "url", "blocks", "nodes", "parents", "texts", "looks"])

    read = pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        run, "page_id long, url string, blocks array<struct<element: int, text: string, main: boolean>>, nodes array<long>, parents array<int>,"
             " texts array<struct<node: long, value: long, inside: boolean, first: int>>, looks array<struct<node: long, value: long>>")
    host = F.lower(F.regexp_extract("url", r"://([^/?#]*)", 1))
    main = F.xxhash64(F.transform(F.filter("blocks", lambda b: b["main"]), lambda b: b["text"]))
    return read.withColumn("main", main).withColumn("host", F.when(host != "", host))


def template_branches(pages: DataFrame, least_importance: float, least_beside: float, least_pages: int) -> DataFrame:
    """(host, branches): nodes of low importance. Pages with the same main text count once.

    The importance of text is 1 less the mean of log(pages with the same text) / log(pages with the
    node); that of looks is the entropy of the children's looks, in the same unit. Nodes that hold what
    seems to be the main part of any page must only reach least_importance, others least_beside.
    """
    own = pages.where("host is not null and size(blocks) > 0").select("host", "main", "texts", "looks").dropDuplicates(["host", "main"])
    own = Workspace(pages.sparkSession).save(own, "page-nodes")
    logs = F.sum(F.col("n") * F.log("n"))
    text = (own.select("host", F.inline("texts")).groupBy("host", "node", "value")
            .agg(F.count("*").alias("n"), F.sum("first").alias("first"), F.max("inside").alias("inside"))
            .groupBy("host", "node").agg(F.sum("first").alias("pages"), F.max("inside").alias("inside"), (logs / F.sum("n")).alias("same"))
            .where(F.col("pages") >= max(least_pages, 2)).withColumn("text_importance", 1 - F.col("same") / F.log("pages")))
    looks = (own.select("host", F.inline("looks")).groupBy("host", "node", "value").agg(F.count("*").alias("n"))
             .groupBy("host", "node").agg(F.count("*").alias("looks"), F.sum("n").alias("all"), (logs / F.sum("n")).alias("alike"))
             .withColumn("look_importance", F.when(F.col("all") > 1, 1 - F.col("alike") / F.log("all")).otherwise(1.0)))
    weight = 1 - F.pow(F.lit(DAMPING), F.col("looks") - 1)
    importance = weight * F.col("look_importance") + (1 - weight) * F.col("text_importance")
    low = text.join(looks, ["host", "node"]).where(importance < F.when(F.col("inside"), least_importance).otherwise(least_beside))
    return low.groupBy("host").agg(F.collect_list("node").alias("branches"))


def _without_branches(rows: DataFrame) -> DataFrame:
    """Join the main blocks outside the site's low branches; dropped_blocks counts those inside."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, dropped = [], []
            for blocks, nodes, parents, branches in zip(*(batch.column(i) for i in range(2, 6))):
                low, cut = set(branches.as_py() or ()), []
                for node, parent in zip(nodes.as_py(), parents.as_py()):
                    cut.append(node in low or (bool(cut) and cut[parent]))
                blocks = blocks.as_py()
                texts.append("\n".join(b["text"] for b in blocks if b["main"] and not cut[b["element"]]))
                dropped.append(sum(cut[b["element"]] for b in blocks))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(dropped, pa.int32())],
                                             ["page_id", "url", "text", "dropped_blocks"])

    return rows.select("page_id", "url", "blocks", "nodes", "parents", "branches").mapInArrow(run, "page_id long, url string, text string, dropped_blocks int")


def main_text(pages: DataFrame, least_importance: float = 0.1, least_beside: float = 0.75, least_pages: int = 10) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars, dropped_blocks (cut with the site's tree).

    pages needs page_id, url and html; other columns are ignored. Character references are decoded,
    white space inside a block becomes one space, and blocks are joined by line ends in page order.
    Null and empty pages, and pages without main text, give an empty text. A branch is only judged on
    hosts with least_pages different pages that have it; elsewhere, and on pages without a host, the
    names of elements decide alone. Repeated rows each give a row.
    """
    space = Workspace(pages.sparkSession)
    read = space.save(page_blocks(pages), "page-blocks")
    found = space.save(template_branches(read, least_importance, least_beside, least_pages).withColumnRenamed("host", "_host"), "templates")
    rows = _without_branches(read.drop("texts", "looks").join(found, F.col("host") == F.col("_host"), "left"))
    return rows.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "dropped_blocks")
