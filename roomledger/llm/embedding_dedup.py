"""Near-duplicate vectors by a permutation-based index.

Each vector is described by its nearest reference points (pivots). An inverted list holds, for
each label and pivot, the vectors near that pivot; vectors that share enough pivots are
compared exactly. Each pair is compared in the list of the first pivot it shares and nowhere
else, and a list returns link counts and as many links as connect its vectors, not
every pair. Long lists are cut into blocks, so no task holds one whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.operators.components import connected_components
from roomledger.sources.intermediate import materialize, read_table

# The pivots are a bounded sample of the vectors themselves, chosen by a hash of their ids.
PIVOTS = 256
NEAREST = 10
SHARED = 2
BLOCK_VECTORS = 1024


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, count: int = NEAREST) -> np.ndarray:
    """Numbers of the pivots nearest to each vector, nearest first."""
    return np.argsort(-(_unit(vectors) @ pivots.T), axis=1, kind="stable")[:, :count]


def _compare_block(pivots: int, least: float):
    """Link counts and connecting links of one block of an inverted list."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, _, pivot, i, j = key
        vectors = _unit(np.stack([np.frombuffer(v, np.float64) for v in rows["vector"]]))
        near = np.zeros((len(rows), pivots), dtype=np.float32)
        np.put_along_axis(near, np.stack(rows["near"]).astype(int), 1, axis=1)
        linked = (vectors @ vectors.T >= least) & (near @ near.T >= SHARED) & (near[:, :pivot] @ near[:, :pivot].T == 0)
        np.fill_diagonal(linked, False)
        if i != j:
            own = rows["own"].to_numpy()
            linked &= own[:, None] != own[None, :]
        ids, counts = rows["rep"].to_numpy(), linked @ rows["copies"].to_numpy()
        other, unseen = ids.copy(), np.ones(len(ids), dtype=bool)
        for start in np.flatnonzero(counts):
            queue = [start] if unseen[start] else []
            unseen[start] = False
            while queue:
                at = queue.pop()
                found = np.flatnonzero(linked[at] & unseen)
                unseen[found], other[found] = False, ids[at]
                queue += found.tolist()
        return pd.DataFrame({"rep": ids, "links": counts, "other": other})[counts > 0]

    return run


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per vector: id, n_links, component_id (smallest id reachable over links), kept.

    Vectors of one label are linked if their cosine is at least ``least``. Null labels,
    null, empty and zero vectors, and vectors with null or non-finite parts link with nothing.
    Vectors of different lengths link with nothing of each other. Ids are integers; a row given twice comes
    out twice and counts as one vector.
    """
    spark = vectors.sparkSession
    all_rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = "label is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)"
    classes = materialize(
        all_rows.where(finite).groupBy("label", "vector").agg(F.min("id").alias("rep"), F.countDistinct("id").alias("copies")), "distinct-vectors"
    )
    sample = classes.orderBy(F.xxhash64("rep"), "rep").select("vector").limit(PIVOTS).collect()
    if sample:
        # Filled up with zeros, vectors of all lengths have cosines with the same pivots; only those of one length are compared.
        width = classes.agg(F.max(F.size("vector"))).first()[0]
        pivots = _unit(np.array([row["vector"] + [0.0] * (width - len(row["vector"])) for row in sample]))

        def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    data = np.zeros((len(batch), width))
                    for row, vector in zip(data, batch["vector"], strict=True):
                        row[: len(vector)] = vector
                    yield batch.assign(near=list(nearest_pivots(data, pivots)), vector=[v.tobytes() for v in batch["vector"]])

        kind = classes.schema["label"].dataType.simpleString()
        described = classes.mapInPandas(describe, f"label {kind}, vector binary, rep long, copies long, near array<int>")
        listed = described.withColumn("pivot", F.explode("near")).withColumn("bytes", F.octet_length("vector"))
        listed = materialize(listed, "pivot-lists")
        blocks = listed.groupBy("label", "bytes", "pivot").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"))
        found = (
            listed.join(blocks, ["label", "bytes", "pivot"])
            .withColumn("own", F.expr("pmod(xxhash64(rep), blocks)"))
            .withColumn("with", F.explode(F.expr("sequence(0L, blocks - 1)")))
            .withColumns({"i": F.least("own", "with"), "j": F.greatest("own", "with")})
            .groupBy("label", "bytes", "pivot", "i", "j")
            .applyInPandas(_compare_block(len(pivots), least), "rep long, links long, other long")
        )
    else:
        found = spark.createDataFrame([], "rep long, links long, other long")
    found = materialize(found, "vector-links")
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    components = connected_components(found, "rep", "other").withColumnRenamed("node", "rep")
    grouped = classes.select("label", "vector", "rep", "copies").join(links, "rep", "left").join(components, "rep", "left")
    return (
        all_rows.join(grouped, ["label", "vector"], "left")
        .select(
            F.col("id").alias(id_col),
            (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).cast("long").alias("n_links"),
            F.coalesce("component", "rep", "id").alias("component_id"),
        )
        .withColumn("kept", F.col(id_col) == F.col("component_id"))
    )


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table within equal labels."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
