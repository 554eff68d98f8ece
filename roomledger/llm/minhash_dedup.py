"""Near-duplicate documents by MinHash.

Each document is the set of its distinct word shingles. Many universal hash
functions give each set its minima; runs of minima form band keys, and documents
that share a band key are candidates. Documents with equal sets count as one
class from then on. Small candidate groups are paired and first checked by their
signatures; large ones are compared in blocks inside tasks, which return only as
many links as connect the block. Every link is confirmed on the full sets, and
connected components come from alternating large-star and small-star.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.word_hashes import mix, sequence_hashes, word_hashes
from roomledger.operators.components import connected_components
from roomledger.sources.intermediate import materialize, read_table

BANDS, ROWS = 32, 6
SHINGLE_WORDS = 5
# Candidate groups up to this size are paired directly; larger ones are compared in blocks.
PAIRED_GROUP = 48
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 256, 200_000
# The signature estimate of a pair at the threshold stays above threshold - SLACK in all but one of 10**5 cases.
SLACK = 0.12

_rng = np.random.RandomState(20_011)
_FACTORS = (_rng.randint(0, 2**31, BANDS * ROWS).astype(np.uint32) << 1) | 1
_OFFSETS = _rng.randint(0, 2**32, BANDS * ROWS, dtype=np.uint64).astype(np.uint32)


def shingle_set(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct shingle hashes of a text: A-Z lower-cased, words split at ASCII white space.

    A text with fewer words than a shingle is one shingle; one without words has none.
    """
    words = word_hashes((text or "").encode("utf-8", "surrogatepass").lower())
    if not len(words):
        return words
    return np.unique(sequence_hashes(words, min(shingle_words, len(words))))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each hash function over the set."""
    narrow = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(BANDS * ROWS, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(narrow), 2048):
        hashed = _FACTORS[:, None] * narrow[None, at : at + 2048]
        hashed += _OFFSETS[:, None]
        np.minimum(lowest, hashed.min(axis=1), out=lowest)
    return lowest


def _band_keys(lowest: np.ndarray) -> np.ndarray:
    rows = lowest.reshape(BANDS, ROWS).astype(np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, row])
    return keys.view(np.int64)


def _describe(shingle_words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc"], batch["text"], strict=True):
                shingles = shingle_set(text, shingle_words)
                if len(shingles):
                    low = signature(shingles)
                    rows.append((doc, len(shingles), xxhash.xxh3_128_digest(shingles), _band_keys(low), (low & 255).astype(np.uint8).tobytes()))
                else:
                    rows.append((doc, 0, None, None, None))
            yield pd.DataFrame(rows, columns=["doc", "n_shingles", "set_key", "bands", "sketch"])

    return run


def _sets(shingle_words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc": batch["doc"], "shingles": [shingle_set(t, shingle_words).tobytes() for t in batch["text"]]})

    return run


def _similar(percent: int, both, size_a, size_b):
    return 100 * both >= percent * (size_a + size_b - both)


def _confirm(percent: int):
    """Keep the pairs whose full sets are similar enough."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for left, right in zip(batch["left_set"], batch["right_set"], strict=True):
                a, b = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                keep.append(bool(_similar(percent, len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b))))
            yield batch.loc[keep, ["a", "b"]]

    return run


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the pairwise intersections of the given sets, as a matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float64)
    for low in range(0, int(shared.sum()), 4096):
        first, last = np.searchsorted(column, [low, low + 4096])
        present = np.zeros((len(sets), 4096), dtype=np.float32)
        present[owner[first:last], column[first:last] - low] = 1
        total += present @ present.T
    return total


def _connect_block(percent: int):
    """Links that connect all similar documents of one block pair."""

    def run(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.drop_duplicates("doc")
        docs = batch["doc"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in batch["shingles"]]
        sizes = np.array([len(s) for s in sets], dtype=np.float64)
        linked = _similar(percent, common_counts(sets), sizes[:, None], sizes[None, :])
        unseen, links = np.ones(len(docs), dtype=bool), []
        for start in range(len(docs)):
            if not unseen[start]:
                continue
            unseen[start], queue = False, [start]
            while queue:
                at = queue.pop()
                found = np.flatnonzero(linked[at] & unseen)
                unseen[found] = False
                links += [(docs[at], docs[x]) for x in found]
                queue += found.tolist()
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: id, n_shingles, component_id (smallest id reachable over links), kept.

    Two documents are linked if 100 * |intersection| >= percent * |union| of their
    shingle sets. Null and empty texts have no shingles, link with nothing and are
    kept. Ids are integers, one for each text; a row given twice comes out twice. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    described = materialize(
        texts.mapInPandas(_describe(shingle_words), "doc long, n_shingles long, set_key binary, bands array<long>, sketch binary"),
        "signatures",
    )
    classes = described.where("set_key is not null").groupBy("set_key").agg(F.min("doc").alias("doc"))
    # Rows given twice are described twice.
    classes = materialize(classes.join(described.select("doc", "n_shingles", "bands", "sketch"), "doc").dropDuplicates(["doc"]), "shingle-sets")

    keyed = classes.select("doc", "n_shingles", F.explode("bands").alias("key"))
    groups = keyed.groupBy("key").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("weight")).where("members > 1")
    members = materialize(keyed.join(groups, "key"), "bands")

    small = members.where(F.col("members") <= PAIRED_GROUP).select("key", "doc", "n_shingles")
    sketches = classes.select("doc", "sketch")
    pairs = (
        small.toDF("key", "a", "size_a")
        .join(small.toDF("key", "b", "size_b"), "key")
        .where("a < b")
        .where(f"100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)")
        .select("a", "b")
        .distinct()
        .join(sketches.toDF("a", "sketch_a"), "a")
        .join(sketches.toDF("b", "sketch_b"), "b")
    )
    pairs = materialize(pairs.mapInPandas(_estimate(percent), "a long, b long"), "candidates")

    blocks = F.greatest(F.ceil(F.col("members") / BLOCK_DOCUMENTS), F.ceil(F.col("weight") / BLOCK_SHINGLES))
    large = (
        members.where(F.col("members") > PAIRED_GROUP)
        .withColumn("blocks", blocks)
        .withColumn("own", F.expr("pmod(xxhash64(doc), blocks)"))
        .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
        .select("key", "doc", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )
    wanted = pairs.select("a").union(pairs.select("b")).union(members.where(F.col("members") > PAIRED_GROUP).select("doc")).distinct().toDF("doc")
    sets = materialize(texts.join(wanted, "doc", "left_semi").mapInPandas(_sets(shingle_words), "doc long, shingles binary"), "candidate-sets")
    confirmed = (
        pairs.join(sets.toDF("a", "left_set"), "a").join(sets.toDF("b", "right_set"), "b").mapInPandas(_confirm(percent), "a long, b long")
    )
    connected = large.join(sets, "doc").groupBy("key", "i", "j").applyInPandas(_connect_block(percent), "a long, b long")
    components = connected_components(confirmed.union(connected), "a", "b")

    by_class = classes.select("set_key", F.col("doc").alias("node")).join(components, "node", "left")
    return (
        described.select("doc", "n_shingles", "set_key")
        .join(by_class, "set_key", "left")
        .select(F.col("doc").alias(id_col), "n_shingles", F.coalesce("component", "node", "doc").alias("component_id"))
        .withColumn("kept", F.col(id_col) == F.col("component_id"))
    )


def _estimate(percent: int):
    """Keep the pairs whose signatures do not rule out the wanted similarity."""
    least = percent / 100 - SLACK

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                a, b = (np.frombuffer(b"".join(batch[c]), np.uint8).reshape(len(batch), -1) for c in ("sketch_a", "sketch_b"))
                yield batch.loc[(a == b).mean(axis=1) >= least, ["a", "b"]]

    return run


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of the whole ``documents`` table at a similarity of 0.85, one row per document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), percent=85)
