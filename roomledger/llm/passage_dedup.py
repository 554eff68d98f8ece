"""Removing passages that an earlier document already has.

Every run of 13 words is looked up in all earlier documents. A factor is a stretch whose
every run stands in one earlier document, though not always in one piece. Since factors are grown from looked-up runs, runs across the border of two factors are
checked like all others.

The index of runs is kept small in two steps. Of the short phrases inside a run, the one with
the lowest hash is its anchor, so equal runs have equal anchors. Only runs whose anchor
stands in several documents are indexed in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.word_hashes import sequence_hashes, word_hashes
from roomledger.sources.intermediate import materialize_at, read_table, remove_folder

RUN_WORDS = 13
ANCHOR_WORDS = 4


def _runs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of a text, and of the anchor of each."""
    words = word_hashes(text.encode("utf-8", "surrogatepass"))
    runs = sequence_hashes(words, RUN_WORDS)
    if not len(runs):
        return runs, runs
    phrases = sequence_hashes(words, ANCHOR_WORDS)
    lowest = phrases[: len(runs)].copy()
    for shift in range(1, RUN_WORDS - ANCHOR_WORDS + 1):
        np.minimum(lowest, phrases[shift : shift + len(runs)], out=lowest)
    return runs, lowest


def _anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc": batch["doc"], "anchors": [np.unique(_runs(t)[1]).view(np.int64) for t in batch["text"]]})


def _shared_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for text, anchors in zip(batch["text"], batch["anchors"], strict=True):
            runs, lowest = _runs(text)
            found.append(np.unique(runs[np.isin(lowest, np.asarray(anchors, np.int64).view(np.uint64))]).view(np.int64))
        yield pd.DataFrame({"doc": batch["doc"], "runs": found})


def factors(runs: np.ndarray, known: np.ndarray, references: np.ndarray) -> list[tuple[int, int, int]]:
    """Factors (start, end, reference) in words, from a text's runs and the earlier document of each known one."""
    order = np.argsort(known)
    at = order[np.minimum(np.searchsorted(known, runs, sorter=order), len(known) - 1)]
    places = np.flatnonzero(known[at] == runs)
    if not len(places):
        return []
    source = references[at[places]]
    cuts = np.flatnonzero((np.diff(places) != 1) | (np.diff(source) != 0)) + 1
    return [(int(p[0]), int(p[-1]) + RUN_WORDS, int(s[0])) for p, s in zip(np.split(places, cuts), np.split(source, cuts), strict=True)]


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, text, found in zip(batch["doc"], batch["text"], batch["found"], strict=True):
            words, spans = text.encode("utf-8", "surrogatepass").split(), []
            keep = np.ones(len(words), dtype=bool)
            if found is not None and len(found):
                known, references = (np.array([f[k] for f in found], dtype=np.int64) for k in ("run", "reference"))
                spans = factors(_runs(text)[0].view(np.int64), known, references)
                for start, end, _ in spans:
                    keep[start:end] = False
            kept = words if keep.all() else [words[i] for i in np.flatnonzero(keep)]
            rows.append((doc, len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass"), [{"start": a, "end": b, "reference": r} for a, b, r in spans]))
        yield pd.DataFrame(rows, columns=["doc", "n_words", "n_removed", "kept_text", "factors"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_words, n_removed, kept_text and the removed factors.

    Words are split at ASCII white space and compared unchanged; kept words are joined by one
    space. Every word goes that lies in a run of 13 words which also stands in a
    document of smaller id, whatever is removed from that one. Null texts have no words.
    Ids must be unique integers.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"))

    anchors = texts.mapInPandas(_anchors, "doc long, anchors array<long>").select("doc", F.explode("anchors").alias("anchor"))
    anchors, anchors_at = materialize_at(anchors, "anchors")
    common = anchors.groupBy("anchor").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high").select("anchor")
    by_document = anchors.join(common, "anchor").groupBy("doc").agg(F.collect_list("anchor").alias("anchors"))  # bounded by the document
    by_document, common_at = materialize_at(by_document, "shared-anchors")
    remove_folder(spark, anchors_at)

    runs = texts.join(by_document, "doc").mapInPandas(_shared_runs, "doc long, runs array<long>").select("doc", F.explode("runs").alias("run"))
    runs, runs_at = materialize_at(runs, "runs")
    remove_folder(spark, common_at)
    first = runs.groupBy("run").agg(F.min("doc").alias("reference"), F.max("doc").alias("last")).where("reference < last").drop("last")
    found = runs.join(first, "run").where("reference < doc").groupBy("doc").agg(F.collect_list(F.struct("run", "reference")).alias("found"))
    found, _ = materialize_at(found, "repeated-runs")
    remove_folder(spark, runs_at)

    schema = "doc long, n_words long, n_removed long, kept_text string, factors array<struct<start:int,end:int,reference:long>>"
    return texts.join(found, "doc", "left").mapInPandas(_cut, schema).withColumnRenamed("doc", id_col)


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of the whole ``documents`` table: word counts and a digest of what is kept."""
    kept = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
