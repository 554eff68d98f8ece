"""Token ids on disk, readable document by document.

A folder holds three tables that any Spark store can keep:

- ``dictionary``: one row with a zstandard dictionary, trained on the id arrays of a
  bounded sample, and its SHA-256 hash;
- ``blocks``: documents in ascending id order. ``frames`` joins the separately compressed
  id arrays (little-endian unsigned 32-bit) of up to 512 documents; ``ends`` is the index of
  offsets at which they end;
- ``parts``: the number of ids before each part of the blocks.

So one short document costs one block read and one small decompression.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.piece_cache import WORDS_CHARS, portions
from roomledger.llm.tokenizer_ids import piece_cache, tokenizer_text
from roomledger.sources.intermediate import read_table
from roomledger.workspace import new_run_dir

# The dictionary is trained on the beginnings of so many documents, chosen by a hash of their ids.
SAMPLED_DOCUMENTS, SAMPLED_CHARS = 1000, 4000
DICTIONARY_BYTES = 64 * 1024
BLOCK_DOCUMENTS = 512
LEVEL = 1
BLOCK_SCHEMA = "part int, first_id long, last_id long, start long, dictionary_sha256 string, ids array<long>, sizes array<long>, ends array<long>, frames binary"


def train_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary from id arrays; where they are too few to train on, they are the dictionary."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    if not data:
        return None
    dictionary = zstandard.ZstdCompressionDict(data)
    dictionary.precompute_compress(level=LEVEL)  # else each document would pay for it
    return dictionary


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int, keeps_space: bool, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all documents and write them to the new folder ``path``.

    ``definition`` is the content of a tokenizer file; ``keeps_space`` tells whether that
    tokenizer encodes white space. Null texts count as empty; each document is closed by
    ``end_id``. Ids of documents must be unique integers.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"))
    chosen = [doc for (doc,) in texts.select("doc").orderBy(F.xxhash64("doc"), "doc").limit(SAMPLED_DOCUMENTS).collect()]
    sample = texts.where(F.col("doc").isin(chosen)).select(F.substring("text", 1, SAMPLED_CHARS))
    cache = piece_cache(definition, keeps_space)
    trained = train_dictionary([cache.encode(text) for (text,) in sample.collect()])
    digest = hashlib.sha256(trained).hexdigest()
    docs.sparkSession.createDataFrame([(digest, bytearray(trained))], "sha256 string, dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache, end = piece_cache(definition, keeps_space), np.array([end_id], dtype="<u4").tobytes()
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(trained))
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in portions(zip(batch["doc"], batch["text"], strict=True), most=WORDS_CHARS):
                encoded = cache.encode_all([text for _, text in rows])
                for at in range(0, len(rows), BLOCK_DOCUMENTS):
                    ids, sizes, frames = [], [], []
                    for (doc, _), own in zip(rows[at : at + BLOCK_DOCUMENTS], encoded[at : at + BLOCK_DOCUMENTS], strict=True):
                        own += end
                        ids.append(doc)
                        sizes.append(len(own) // 4)
                        frames.append(compressor.compress(own))
                    yield pd.DataFrame([(part, ids[0], ids[-1], start, digest, ids, sizes, list(accumulate(map(len, frames))), b"".join(frames))])
                    start += sum(sizes)

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = texts.repartitionByRange(parts, "doc").sortWithinPartitions("doc")
    ordered.mapInPandas(run, BLOCK_SCHEMA).write.parquet(f"{path}/blocks")
    blocks = docs.sparkSession.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    totals = blocks.groupBy("part").agg(F.sum(F.expr("aggregate(sizes, 0L, (a, b) -> a + b)"))).orderBy("part").collect()  # a row for each part
    before = [0, *accumulate(total for _, total in totals)]
    rows = [(part, start) for (part, _), start in zip(totals, before, strict=False)]
    docs.sparkSession.createDataFrame(rows, "part int, before long").coalesce(1).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str, first_id: int | None = None, last_id: int | None = None) -> DataFrame:
    """Documents of a folder, or those of an id range: doc_id, start, n_tokens and ids as a binary."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    if first_id is not None:
        blocks = blocks.where(F.col("last_id") >= first_id)
    if last_id is not None:
        blocks = blocks.where(F.col("first_id") <= last_id)
    row = spark.read.parquet(f"{path}/dictionary").first()
    expected, trained = row["sha256"], bytes(row["dictionary"])
    low = -(1 << 63) if first_id is None else first_id
    high = (1 << 63) - 1 if last_id is None else last_id

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = zstandard.ZstdDecompressor(dict_data=_dictionary(trained))
        for batch in batches:
            for block in batch.itertuples():
                if block.dictionary_sha256 != expected:
                    raise ValueError(f"block of part {block.part} was written with another dictionary")
                starts = block.before + block.start + np.concatenate([[0], np.cumsum(block.sizes)])
                cuts = [0, *block.ends]
                wanted = [k for k, doc in enumerate(block.ids) if low <= doc <= high]
                yield pd.DataFrame({
                    "doc_id": [block.ids[k] for k in wanted],
                    "start": [starts[k] for k in wanted],
                    "n_tokens": [block.sizes[k] for k in wanted],
                    "ids": [reader.decompress(block.frames[cuts[k] : cuts[k + 1]]) for k in wanted],
                })

    parts = spark.read.schema("part int, before long").parquet(f"{path}/parts")
    return blocks.join(F.broadcast(parts), "part").mapInPandas(run, "doc_id long, start long, n_tokens long, ids binary")  # a row for each part


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole ``documents`` table as token files, each document closed by id 1, and read them back."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_text("word_bpe_49k.json"), end_id=1, keeps_space=False)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
