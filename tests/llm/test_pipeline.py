"""Stages of the corpus pipeline on small rows made up for these tests."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(n, seed):
    return [f"w{seed}x{i}" for i in range(n)]


def test_one_row_of_each_group_stays_where_ids_repeat(spark):
    text, other = " ".join(words(60, 1)), " ".join(words(60, 2))
    rows = [(1, text), (1, text), (2, text + " end"), (1, other), (None, other), (None, " ".join(words(60, 3))), (3, None), (4, "")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    got = [(r.doc_id, r.text) for r in kept.collect()]
    assert sorted(got, key=str) == sorted([(1, text), (None, other), (None, " ".join(words(60, 3))), (3, None), (4, "")], key=str)
