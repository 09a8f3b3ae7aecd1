"""Near-duplicate embeddings: sign hashing in several tables, exact cosines, connected components.

Equal vectors of one label are one class, so that copies cost nothing. Every class gets a signature
in each table: the sides of random hyperplanes that it lies on. Classes with the same signature in
some table are compared by their exact cosine. The number of bits follows the number of classes, and
the number of tables is what a pair right at the threshold needs to meet with the given recall; closer
pairs meet more surely. Large buckets are cut into blocks, and each pair of blocks is a group of its
own, so no bucket is too large for a task and none is capped.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandworks.llm.components import connected_components
from strandworks.llm.simhash import lowest_labels
from strandworks.llm.tables import Workspace

BUCKET_ROWS = 256
BLOCK_ROWS = 1_000


def table_shape(classes: int, threshold: float, recall: float) -> tuple[int, int]:
    """Bits of a signature and number of tables."""
    bits = max(1, math.ceil(math.log2(max(2, classes / BUCKET_ROWS))))
    same = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - same))


def _sign(classes: DataFrame, bits: int, tables: int, seed: int) -> DataFrame:
    weights = 1 << np.arange(bits, dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            signs = []
            for vector in batch.column("vector"):
                v = vector.values.to_numpy().astype(np.float64)
                if len(v) not in planes:
                    planes[len(v)] = np.random.default_rng([seed, len(v)]).standard_normal((tables * bits, len(v)))
                signs.append((planes[len(v)] @ (v / np.abs(v).max()) > 0).reshape(tables, bits) @ weights)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(signs, pa.list_(pa.int64()))], [*batch.schema.names, "signs"])

    kind = classes.schema["vector"].dataType.simpleString()
    return classes.mapInArrow(run, f"label {classes.schema['label'].dataType.simpleString()}, vector {kind}, rep long, copies long, signs array<long>")


def _compare(threshold: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Links of one group: for each class the vectors linked for the first time, and the smallest class it reaches."""
    def run(part: pd.DataFrame) -> pd.DataFrame:
        rep, copies, block, table = part["rep"].to_numpy(), part["copies"].to_numpy(), part["block"].to_numpy(), int(part["table"].iloc[0])
        vectors, signs = np.stack(part["vector"]).astype(np.float64), np.stack(part["signs"])
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        near = (vectors @ vectors.T) / np.outer(norms, norms) >= threshold
        cell = part["cell"].iloc[0]
        if cell[0] != cell[1]:  # pairs within a block have a group of their own
            near &= block[:, None] != block
        np.fill_diagonal(near, False)
        first = near.copy()
        for earlier in range(table):
            first &= signs[:, earlier, None] != signs[:, earlier]
        return pd.DataFrame({"rep": rep, "n": first @ copies, "low": lowest_labels(near | np.eye(len(rep), dtype=bool), rep)})[near.any(axis=1)]

    return run


def embedding_links(rows: DataFrame, threshold: float = 0.93, recall: float = 0.995, seed: int = 7) -> DataFrame:
    """Link vectors of equal label with a cosine of at least threshold.

    rows needs vec_id, embedding and label; other columns are ignored. Returns for every row vec_id,
    n_links (other vectors linked directly), component_id (smallest vec_id that links reach) and kept
    (whether it is that one). Vectors of different lengths aren't linked, nor are those without a label,
    null, empty or zero vectors, and vectors with null or non-finite parts: these have no links and are
    their own component. An empty table gives no rows.
    """
    space = Workspace(rows.sparkSession)
    part = F.col("embedding")
    fine = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.forall(part, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists(part, lambda x: x != 0))
    own = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding", F.coalesce(fine, F.lit(False)).alias("fine"))
    classes = space.save(own.where("fine").groupBy("label", F.col("embedding").alias("vector")).agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")), "vectors")
    bits, tables = table_shape(classes.count(), threshold, recall)
    signed = space.save(_sign(classes, bits, tables, seed), "signed")

    placed = signed.select("*", F.size("vector").alias("size"), F.posexplode("signs").alias("table", "sign"))
    bucket = ["label", "size", "table", "sign"]
    sizes = placed.groupBy(*bucket).agg(F.count("*").alias("members")).where("members > 1").withColumn("blocks", F.ceil(F.col("members") / BLOCK_ROWS))
    cells = (placed.join(sizes, bucket).withColumn("block", F.pmod(F.xxhash64("rep"), "blocks"))
             .withColumn("cell", F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: F.array(F.least("block", b), F.greatest("block", b))))))
    found = space.save(cells.select(*bucket, "cell", "block", "rep", "copies", "vector", "signs").groupBy(*bucket, "cell")
                       .applyInPandas(_compare(threshold), "rep long, n long, low long"), "links")

    counts = found.groupBy("rep").agg(F.sum("n").alias("n"))
    members = connected_components(found, "rep", "low").withColumnRenamed("node", "rep")
    known = classes.join(counts, "rep", "left").join(members, "rep", "left").select(
        F.col("label").alias("_label"), "vector", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "rep").alias("component_id"))
    out = own.join(known, F.col("fine") & (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("vector")), "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
