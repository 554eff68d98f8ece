"""Nearest neighbours of vectors by inner product, found over a neighbour graph.

The graph is built by descent: every vector starts with the best of two random groups, and then the neighbours of each
vector are introduced to each other, round after round, as neighbours of neighbours are likely to be near. A search
starts at the query's own place in the graph and follows its best candidates until none of them has better neighbours.

Both steps are joins: blocks of vectors receive the vectors of their neighbours, each once, and return only those pairs that
improve a list. For the graph, vectors get one more coordinate that gives all the same length, so that a large
inner product means a small distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.sources.intermediate import materialize, read_table

# Neighbours kept for each vector, and candidates kept for each query.
NEIGHBOURS, WIDTH = 32, 128
# Vectors whose neighbours one call compares at most, calls that small tables are dealt to, and vectors of a random group at the start.
BLOCK, LEAST_BLOCKS, START = 8192, 8, 1024
# Descent and search end once a round renews fewer than one in twenty neighbours, or serves fewer than one in twenty queries.
RENEWED = 0.05
PAIRS = "id long, other long, score float, old boolean"


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), dtype=np.float32).reshape(len(vectors), -1)


def _best(rows: pd.DataFrame, width: int) -> pd.DataFrame:
    """The ``width`` best others of each id. A pair given twice counts once, as old if it was old before."""
    rows = pd.concat([rows[rows["old"]], rows[~rows["old"]]]).drop_duplicates(["id", "other"])
    rows = rows.iloc[np.lexsort((-rows["score"], rows["id"]))]
    ids = rows["id"].to_numpy()
    starts = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1))
    return rows[np.arange(len(ids)) - np.repeat(starts, np.diff(starts, append=len(ids))) < width]


def _new(ids: np.ndarray, others: np.ndarray, scores: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"id": ids, "other": others, "score": scores, "old": False})


def _start(width: int):
    """The best within one group."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        vectors, ids = _matrix(rows["vector"]), rows["id"].to_numpy()
        scores = vectors @ vectors.T
        np.fill_diagonal(scores, -np.inf)
        count = min(width, len(ids) - 1)
        best = np.argpartition(-scores, max(count - 1, 0), axis=1)[:, :count]
        return _new(np.repeat(ids, count), ids[best].ravel(), np.take_along_axis(scores, best, 1).ravel())

    return run


def _opened(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, pd.DataFrame, np.ndarray, np.ndarray]:
    """Ids and vectors of a block, its own places, and their members as one array of row numbers with its bounds."""
    rows = rows.sort_values("id")
    ids, places = rows["id"].to_numpy(), rows[rows["members"].notna()]
    members = np.searchsorted(ids, np.concatenate(places["members"].to_numpy()))
    return ids, _matrix(rows["vector"]), places, members, np.cumsum([0, *places["members"].str.len()])


def _introduce(width: int):
    """Compare the members of each place with each other; return the pairs that improve a member's list."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        ids, vectors, places, members, bounds = _opened(rows)
        none = len(ids)  # fills short rows up
        vectors = np.vstack([vectors, np.zeros((1, vectors.shape[1]), dtype=np.float32)])
        floors = np.append(rows.sort_values("id")["floor"].to_numpy(), np.inf).astype(np.float32)
        sizes = np.diff(bounds)
        at = np.full((len(places), sizes.max()), none)
        at[np.arange(at.shape[1]) < sizes[:, None]] = members
        found = []
        for start in range(0, len(at), 256):
            part = at[start : start + 256]
            near = vectors[part]
            scores = near @ near.transpose(0, 2, 1)
            place, one, other = np.unravel_index(np.flatnonzero(scores > floors[part][:, :, None]), scores.shape)
            one, other, scores = part[place, one], part[place, other], scores[place, one, other]
            real = (one != other) & (other != none)
            found.append(_new(one[real], other[real], scores[real]).drop_duplicates(["id", "other"]))
        best = _best(pd.concat(found), width)
        return best.assign(id=ids[best["id"]], other=ids[best["other"]])

    return run


def _score(width: int):
    """Score the members of the places that each query visits; return those that improve its candidates."""

    def run(visits: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if visits.empty:
            return _new(*np.empty((3, 0)))
        ids, vectors, places, members, bounds = _opened(rows)
        queries = _matrix(visits["vector"]).copy()
        queries[:, -1] = 0  # the added coordinate is no part of the product
        numbers, found = places["id"].to_numpy(), []
        for query, vector, floor, visited in zip(visits["id"], queries, visits["floor"], visits["places"], strict=True):
            at = np.unique(np.concatenate([members[bounds[k] : bounds[k + 1]] for k in np.searchsorted(numbers, visited)]))
            scores = vectors[at] @ vector
            better = np.flatnonzero(scores > floor)
            if len(better) > width:
                better = better[np.argpartition(-scores[better], width)[:width]]
            found.append((np.full(len(better), query), ids[at[better]], scores[better]))
        return _new(*(np.concatenate(c) for c in zip(*found, strict=True)))

    return run


def _block(name: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(name), F.lit(blocks))


def _merged(pairs: DataFrame, found: DataFrame, width: int, blocks: int) -> DataFrame:
    """The best of known and found pairs; the known ones become old."""
    both = pairs.withColumn("old", F.lit(True)).unionByName(found)
    return materialize(both.groupBy(_block("id", blocks)).applyInPandas(lambda rows: _best(rows, width), PAIRS), "neighbours")


def _floors(pairs: DataFrame, width: int) -> DataFrame:
    """What a score must exceed to enter the list of each id."""
    full = F.when(F.count("*") >= width, F.min("score")).otherwise(F.lit(float("-inf")).cast("float"))
    return pairs.groupBy("id").agg(full.alias("floor"))


def _served(pairs: DataFrame, vectors: DataFrame, width: int, blocks: int) -> DataFrame:
    """The rows that each block needs: its own places, each with its neighbours and the nearest of those it is a neighbour of, and the vectors of all these."""
    nearest = F.row_number().over(Window.partitionBy("other").orderBy(F.desc("score"), "id"))
    listing = pairs.withColumn("place", nearest).where(F.col("place") <= width).select(F.col("other").alias("id"), F.col("id").alias("other"))
    itself = vectors.select("id", F.col("id").alias("other"))
    members = pairs.select("id", "other").union(listing).union(itself).groupBy("id").agg(F.collect_set("other").alias("members"))
    places = materialize(members, "places")
    home = _block("id", blocks)
    needed = places.select(home.alias("block"), F.explode("members").alias("id")).distinct()
    served = needed.join(vectors.join(places, "id"), "id")
    return served.withColumn("members", F.when(F.col("block") == home, F.col("members")))


def neighbour_graph(vectors: DataFrame, count: int, width: int = NEIGHBOURS) -> DataFrame:
    """The nearest others of each of ``count`` vectors, as pairs (id, other, score).

    ``vectors`` has the columns id and vector, 32-bit floats in a binary, all of one length.
    """
    blocks = max(LEAST_BLOCKS, -(-count // BLOCK))
    groups = F.pmod(F.xxhash64("id", "start"), F.lit(max(1, -(-count // START))))
    starts = vectors.withColumn("start", F.explode(F.array(F.lit(1), F.lit(2))))  # two groups each, so that lists lead out of a group
    found = starts.groupBy("start", groups).applyInPandas(_start(width), PAIRS)
    graph = _merged(found.limit(0), found, width, blocks)
    while count > START:
        floored = vectors.join(_floors(graph, width), "id")
        graph = _merged(graph, _served(graph, floored, width, blocks).groupBy("block").applyInPandas(_introduce(width), PAIRS), width, blocks)
        if graph.where("not old").count() < RENEWED * width * count:
            break
    return graph


def graph_search(queries: DataFrame, graph: DataFrame, vectors: DataFrame, count: int, width: int = WIDTH) -> DataFrame:
    """The ``width`` best candidates of each of ``queries``, ids of ``vectors``, as pairs. A query is its own first candidate."""
    blocks = max(LEAST_BLOCKS, -(-count // BLOCK))
    served = materialize(_served(graph, vectors, NEIGHBOURS, blocks).withColumnRenamed("block", "to"), "served")
    pairs = materialize(queries.select("id", F.col("id").alias("other"), F.lit(float("inf")).cast("float").alias("score"), F.lit(False).alias("old")), "candidates")
    asked = pairs.count()
    while True:
        fresh = pairs.where("not old")
        if fresh.select("id").distinct().count() <= RENEWED * asked:
            return pairs
        visits = fresh.groupBy("id", _block("other", blocks).alias("block")).agg(F.collect_list("other").alias("places"))
        visits = visits.join(_floors(pairs, width), "id").join(vectors, "id")
        pairs = _merged(pairs, visits.groupBy("block").cogroup(served.groupBy("to")).applyInPandas(_score(width), PAIRS), width, blocks)


def _packed(length: int, largest: float):
    """Vectors as 32-bit floats, shortened to at most length 1, with a coordinate that makes it 1."""

    def run(batches):
        for batch in batches:
            lifted = np.zeros((len(batch), length + 1))
            for row, vector in zip(lifted, batch["vector"], strict=True):
                row[: len(vector)] = vector / largest / np.sqrt(length)
            lifted[:, -1] = np.sqrt(np.maximum(0, 1 - (lifted**2).sum(axis=1)))
            yield pd.DataFrame({"id": batch["id"], "vector": [row.tobytes() for row in lifted.astype(np.float32)]})

    return run


def nearest_neighbours(vectors: DataFrame, wanted: Column, count: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each row that ``wanted`` selects, its ``count`` nearest other rows: query_id, rank from 1, id and score.

    The score is the inner product in double precision; equal scores are ordered by id. Vectors that are null, zero or hold
    null or non-finite parts take no part. A shorter vector counts as ending in zeros. Copies of a vector
    share one place in the graph. Ids must be unique integers; with fewer other rows, all are returned.
    """
    finite = "size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)"
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(finite)
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    first = rows.withColumn("rank", rank).where(F.col("rank") <= count + 1)
    classes = materialize(first.groupBy("vector").agg(F.min("id").alias("id"), F.collect_list("id").alias("copies")), "distinct-vectors")
    size, length, largest = classes.agg(F.count("*"), F.max(F.size("vector")), F.max(F.expr("aggregate(vector, 0D, (m, x) -> greatest(m, abs(x)))"))).first()
    packed = materialize(classes.select("id", "vector").mapInPandas(_packed(length or 1, largest or 1.0), "id long, vector binary"), "packed-vectors")
    asked = materialize(rows.where(F.col("id").isNotNull()).join(vectors.where(wanted).select(F.col(id_col).cast("long").alias("id")), "id", "left_semi").join(classes.select("vector", F.col("id").alias("place")), "vector"), "queries")
    graph = neighbour_graph(packed, size)
    found = graph_search(asked.select(F.col("place").alias("id")).distinct(), graph, packed, size, max(WIDTH, 2 * count))

    # Rounding to 32 bits may change the order of close candidates, so twice as many are scored exactly.
    close = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score")))
    best = found.withColumn("close", close).where(F.col("close") <= 2 * count).select(F.col("id").alias("place"), F.col("other").alias("id"))
    best = best.join(classes.withColumnRenamed("vector", "near"), "id")
    product = F.aggregate(F.zip_with("vector", "near", lambda a, b: F.coalesce(a * b, F.lit(0.0))), F.lit(0.0), lambda total, x: total + x)
    scored = asked.withColumnRenamed("id", "query_id").join(best.drop("id"), "place").select("query_id", F.explode("copies").alias(id_col), product.alias("score"))
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), id_col))
    return scored.where(F.col(id_col) != F.col("query_id")).withColumn("rank", order).where(F.col("rank") <= count).select("query_id", "rank", id_col, "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector of the whole ``embeddings`` table."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
