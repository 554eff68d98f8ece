"""Packing tokenised documents into training sequences of a fixed length.

Only the number of documents of each length matters for where they go, so the bins
are planned on that bounded table of counts: each bin is filled greedily with the
longest documents that fit, and then its smallest document gives way to two others
if they fill the larger gap more tightly. A bin is repeated for as long as its lengths
last. Then each document takes the place that its rank among those of its length has
in the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.llm.piece_cache import WORDS_CHARS, portions
from roomledger.llm.tokenizer_ids import piece_cache, tokenizer_text
from roomledger.sources.intermediate import materialize, read_table

CAPACITY = 1024
# Documents of one length are ranked in so many independent groups.
RANK_GROUPS = 64
_RANK_BITS = np.int64(42)


def _two_for_one(free: np.ndarray, room: int, least: int) -> tuple[int, int] | None:
    """Two free lengths that fill ``room`` best, if they hold more than ``least``."""
    longest = np.maximum.accumulate(np.where(free > 0, np.arange(len(free)), 0))
    first = np.flatnonzero(free[: room + 1])
    second = longest[room - first]
    total = np.where((second == 0) | ((first == second) & (free[first] < 2)), 0, first + second)
    best = int(total.argmax()) if len(total) else 0
    return (int(first[best]), int(second[best])) if len(total) and total[best] > least else None


def plan_bins(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Places for ``counts[n]`` documents of each length n up to ``capacity``.

    Each row (length, first rank, bin, offset) holds from its first rank on: the next
    document of that length goes to the next bin, at the same offset.
    """
    left, used = counts.astype(np.int64).copy(), np.zeros(capacity + 1, dtype=np.int64)
    left[0], bins, rows = 0, 0, []
    while left.any():
        free, gap, chosen = left.copy(), capacity, []
        while gap and len(fit := np.flatnonzero(free[: gap + 1])):
            chosen.append(int(fit[-1]))
            free[chosen[-1]] -= 1
            gap -= chosen[-1]
        if gap and len(chosen) > 1:
            smallest = chosen[-1]
            free[smallest] += 1
            if better := _two_for_one(free, gap + smallest, smallest):
                chosen[-1:] = better
        lengths, times = np.unique(chosen, return_counts=True)
        repeats = int((left[lengths] // times).min())
        offset = 0
        for length in chosen:
            rows.append((length, used[length], bins, offset))
            used[length] += repeats
            left[length] -= repeats
            offset += length
        bins += repeats
    return np.array(rows, dtype=np.int64).reshape(-1, 4)


def cut_documents(docs: DataFrame, definition: str, end_id: int, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Pieces of the tokenised documents: id, piece, start, length, ids_crc32 and, if asked for, ids.

    ``end_id`` closes each document; null texts count as empty. Documents longer than
    ``capacity`` are cut into full pieces, the first of which may be shorter.
    ``definition`` is the content of a tokenizer file that keeps white space.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache, end = piece_cache(definition, True), np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for part in portions(zip(batch["doc"], batch["text"], strict=True), most=WORDS_CHARS):
                rows = []
                for (doc, _), own_ids in zip(part, cache.encode_all([text for _, text in part]), strict=True):
                    ids = own_ids + end
                    size, at, piece = len(ids) // 4, 0, 0
                    while at < size:
                        until = at + ((size - at - 1) % capacity + 1)
                        own = ids[4 * at : 4 * until]
                        rows.append((doc, piece, at, until - at, zlib.crc32(own), own))
                        at, piece = until, piece + 1
                yield pd.DataFrame(rows, columns=["doc", "piece", "start", "length", "ids_crc32", "ids"])[columns]

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    columns = [field.split()[0] for field in schema.split(", ")]
    texts = docs.select(F.col(id_col).alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"))
    return texts.mapInPandas(run, schema).withColumnRenamed("doc", id_col)


def place_pieces(pieces: DataFrame, id_col: str = "doc_id", capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces that have an id, a piece number and a length.

    The pieces are read twice, so they should come from a written table. Lengths lie
    between 1 and ``capacity``.
    """
    pieces = pieces.withColumn("group", F.pmod(F.xxhash64(id_col, "piece"), F.lit(RANK_GROUPS)).cast("int"))
    sizes = np.zeros((capacity + 1, RANK_GROUPS), dtype=np.int64)
    for row in pieces.groupBy("length", "group").count().toLocalIterator():  # at most capacity * RANK_GROUPS rows
        sizes[row["length"], row["group"]] = row["count"]
    before = np.cumsum(sizes, axis=1) - sizes
    plan = plan_bins(sizes.sum(axis=1), capacity)
    keys = (plan[:, 0] << _RANK_BITS) + plan[:, 1]
    order = np.argsort(keys)
    plan, keys = plan[order], keys[order]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length = batch["length"].to_numpy()
            rank = before[length, batch["group"]] + batch["rank"].to_numpy() - 1
            row = plan[np.searchsorted(keys, (length << _RANK_BITS) + rank, side="right") - 1]
            batch["sequence_id"], batch["offset"] = row[:, 2] + rank - row[:, 1], row[:, 3]
            yield batch.drop(columns=["group", "rank"])

    schema = pieces.drop("group").schema.add("sequence_id", "long").add("offset", "long")
    by_length = Window.partitionBy("length", "group").orderBy(id_col, "piece")
    return pieces.withColumn("rank", F.row_number().over(by_length)).mapInPandas(run, schema)


def sequences(placed: DataFrame) -> DataFrame:
    """The packed sequences themselves (sequence_id, ids), from placed pieces that carry their ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select("sequence_id", F.expr("array_join(transform(parts, p -> hex(p.ids)), '')").alias("ids")).withColumn("ids", F.unhex("ids"))


def pack_documents(docs: DataFrame, definition: str, end_id: int, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenise, cut and place all documents; one row per piece."""
    pieces = materialize(cut_documents(docs, definition, end_id, capacity, id_col, text_col, with_ids), "pieces")
    return place_pieces(pieces, id_col, capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of the whole ``documents`` table in sequences of 1024 tokens, each document closed by id 2."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_text("byte_bpe_50k.json"), end_id=2)
