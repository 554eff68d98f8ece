"""Byte-level BPE encoding and decoding in linear time.

A token sequence is what merging would give exactly if every two neighbours in it
are compatible: merging their joined bytes gives the two back. So an encoder may take
the longest token at each place and step back where it is not compatible with the one
before, with each place given up at most once. Bytes are mapped to Latin-1
characters so that one string automaton finds the tokens at all places.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.piece_cache import PieceCache, portions
from roomledger.sources.intermediate import read_table

# How texts are split before merging; merges never cross the parts.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# About 40 MB a worker process.
REMEMBERED_PAIRS = 300_000


def read_ranks(name: str, folder: str | None = None) -> dict[bytes, int]:
    """Tokens and their ranks from a file of base64 tokens in ``folder`` (by default TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as source:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, source) if token}


class ByteBpe:
    """Encoder and decoder for a vocabulary of ranked byte tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self._automaton.make_automaton()
        self._compatible: dict[int, bool] = {}
        self._split = regex.compile(SPLIT_PATTERN)
        self._pieces = PieceCache(self._encode_chunk, keeps_space=True)

    def merge(self, data: bytes) -> list[int]:
        """Ids by the definition of BPE: merge the neighbours of lowest rank until none is left."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 60), i) for i in range(len(parts) - 1))
            if rank == 1 << 60:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging keeps the border between two neighbouring tokens."""
        pair = left << 32 | right
        known = self._compatible.get(pair)
        if known is None:
            if len(self._compatible) > REMEMBERED_PAIRS:
                self._compatible.clear()
            known = self._compatible[pair] = self.merge(self.tokens[left] + self.tokens[right]) == [left, right]
        return known

    def encode_piece(self, data: bytes) -> list[int]:
        """Ids of one part of the split."""
        whole = self.ranks.get(data)
        if whole is not None and (len(data) == 1 or self.merge(data) == [whole]):
            return [whole]
        options: list[list[tuple[int, int]]] = [[] for _ in data]
        for end, (length, token) in self._automaton.iter(data.decode("latin-1")):
            options[end - length + 1].append((length, token))  # from short to long
        at, ids, starts = 0, [], []
        while at < len(data):
            while options[at]:
                length, token = options[at].pop()
                ahead = at + length
                if (ahead == len(data) or options[ahead]) and (not ids or self.compatible(ids[-1], token)):
                    ids.append(token)
                    starts.append(at)
                    at = ahead
                    break
            else:  # no token fits here, so the one that led here is wrong
                at = starts.pop()
                ids.pop()
        return ids

    def _encode_chunk(self, chunk: str) -> bytes:
        ids = [i for piece in self._split.findall(chunk) for i in self.encode_piece(piece.encode("utf-8"))]
        return np.array(ids, dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text, as little-endian unsigned 32-bit integers."""
        return self._pieces.encode(text)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


_CODECS: dict[str, ByteBpe] = {}


def _worker_codec(key: str, ranks: dict[bytes, int]) -> ByteBpe:
    """One codec per worker process and vocabulary, so that its caches outlast a task."""
    if key not in _CODECS:
        _CODECS.clear()
        _CODECS[key] = ByteBpe(ranks)
    return _CODECS[key]


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text", with_decoded: bool = False) -> DataFrame:
    """One row (id, ids) per document; ids is a binary of little-endian unsigned 32-bit integers.

    Null texts count as empty and give no ids. No special tokens are added or recognised. A row given
    twice comes out twice. ``with_decoded`` adds the column ``decoded``, the bytes that the ids stand
    for, in the same pass, so that no second set of workers has to hold the vocabulary.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    key = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _worker_codec(key, shared.value)
        for batch in batches:
            for part in portions(zip(batch["doc"], batch["text"], strict=True)):
                coded = pd.DataFrame({"doc": [d for d, _ in part], "ids": [codec.encode(t) for _, t in part]})
                yield coded.assign(decoded=[codec.decode(ids) for ids in coded["ids"]]) if with_decoded else coded

    texts = docs.select(F.col(id_col).alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    columns = f"doc {kind}, ids binary" + (", decoded binary" if with_decoded else "")
    return texts.mapInPandas(run, columns).withColumnRenamed("doc", id_col)


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids") -> DataFrame:
    """Add the column ``decoded``: the bytes that the ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        token = shared.value.__getitem__
        return ids.map(lambda x: b"".join(map(token, np.frombuffer(x, dtype="<u4").tolist())))

    return encoded.withColumn("decoded", decode(F.col(ids_col)))


def document_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode the whole ``documents`` table, decode the ids, and return counts and digests of both."""
    ranks = read_ranks("byte_bpe_multi_50k.tiktoken")
    coded = encode_documents(read_table(spark, tables_dir, "documents"), ranks, with_decoded=True)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
