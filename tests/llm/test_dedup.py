"""Deduplication operators against brute-force versions on small rows."""

from __future__ import annotations

import itertools
import math
import random
import re

import numpy as np

from roomledger.llm import line_dedup
from roomledger.llm.embedding_dedup import near_duplicate_vectors
from roomledger.llm.line_dedup import dedup_lines, shared_marks
from roomledger.llm.minhash_dedup import common_counts, near_duplicates
from roomledger.llm.passage_dedup import remove_repeated_passages
from roomledger.operators.components import connected_components
from tests.llm.conftest import words


def components(nodes, links):
    low = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_components_of_chains_stars_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, k) for k in range(101, 140)] + [(5, 4), (7, 7), (200, 201)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect())
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert got == components(nodes, links)
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_equal_brute_force(docs, corpus, no_docs):
    sets = {d: shingles(t) for d, t, *_ in corpus}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    low = components(sets, links)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {d: (len(s), low[d], low[d] == d) for d, s in sets.items()}
    assert near_duplicates(no_docs).count() == 0


def test_large_groups_of_near_copies_stay_connected(spark):
    base = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join(base[: i % 90] + [f"new{i}"] + base[i % 90 + 1 :])) for i in range(90)] + [(99, "something else altogether, not alike")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).where("kept").collect()
    assert sorted(r.doc_id for r in got) == [0, 99]


def test_common_counts_equal_set_intersections():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(0, 9000, n)).astype(np.uint64) for n in (5, 4000, 3000, 1)]
    assert common_counts(sets).tolist() == [[len(np.intersect1d(a, b)) if a is not b else common_counts(sets)[i, i] for b in sets] for i, a in enumerate(sets)]


def test_repeated_passages_equal_brute_force(docs, corpus, no_docs):
    seen, expected = {}, {}
    for doc, text, *_ in corpus:
        w = (text or "").encode().split()
        runs = [tuple(w[i : i + 13]) for i in range(len(w) - 12)]
        gone = {j for i, run in enumerate(runs) if seen.get(run, doc) < doc for j in range(i, i + 13)}
        for run in runs:
            seen.setdefault(run, doc)
        expected[doc] = (len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs).collect()}
    assert got == expected
    assert expected[2][1] == 120 and expected[9][1] == 40
    assert remove_repeated_passages(no_docs).count() == 0


def test_lines_stay_once_and_similar_ones_go(spark, docs, no_docs):
    got = {r.document.doc_id: r for r in dedup_lines(docs).collect()}
    assert got[10].kept_text == "a line that repeats here\nown line one"
    assert got[11].kept_text == "own line two"
    assert got[3].kept_text is None and got[3].n_lines == 0 and got[5].kept_text == " \n "
    long_line = " ".join(f"word{i}" for i in range(300))
    rows = [(1, long_line, 0), (2, long_line.replace("word150 ", "other "), 0), (3, long_line[: len(long_line) // 2], 0)]
    similar = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string, removed int")).collect()
    assert sorted((r.document.doc_id, r.n_removed) for r in similar) == [(1, 0), (2, 1), (3, 0)]
    assert dedup_lines(no_docs).count() == 0
    assert re.fullmatch(r"x+", got[14].kept_text)


def word_edits(a, b):
    row = list(range(len(b) + 1))
    for i, v in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, w in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (v != w))
    return row[-1]


def test_similar_lines_equal_brute_force(spark):
    rng, lines = random.Random(5), []
    for n in (1, 2, 4, 5, 6, 9, *range(10, 41, 3)):
        base = [f"{rng.choice('abcdef')}{rng.randrange(40)}" for _ in range(n)]
        for changes in (0, 1, 1, max(1, n // 10), max(1, n // 10), n // 10 + 2):
            line = base.copy()
            for _ in range(changes):
                at = rng.randrange(len(line) + 1)
                line[at : at + rng.randrange(2)] = [f"new{rng.randrange(999)}"] * rng.randrange(2)
            lines.append(line or ["none"])
    near = lambda a, b: a == b or min(len(a), len(b)) >= 5 and word_edits(a, b) <= max(10, len(a), len(b)) // 10
    low = components(range(len(lines)), [(i, j) for i, j in itertools.combinations(range(len(lines)), 2) if near(lines[i], lines[j])])
    got = dedup_lines(spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id long, text string")).collect()
    assert {r.document.doc_id for r in got if r.n_removed == 0} == set(low.values())
    assert len(set(low.values())) < len(lines) / 2


def marked(spark, lines):
    rows = spark.createDataFrame([(i, 1, " ".join(line)) for i, line in enumerate(lines)], "line_key long, n long, line string")
    return shared_marks(rows, lambda table, name: table).select("mark", "line_key").collect()


def test_similar_lines_share_a_mark(spark):
    rng, lines = random.Random(8), []
    for n in [*range(5, 45), 59, 60, 79, 80, 200]:
        base = [f"w{rng.randrange(10**6)}" for _ in range(n)]
        edits = max(1, n // 10)
        even = {(i + 1) * n // (edits + 1) for i in range(edits)}  # edits as far apart as they can be
        lines += [base, [f"new{i}" if i in even else w for i, w in enumerate(base)], [w for i, w in enumerate(base) if i not in even or n <= 5]]
    marks = {}
    for mark, line in marked(spark, lines):
        marks.setdefault(line, set()).add(mark)
    assert all(marks[i] & marks[i + 1] and marks[i] & marks[i + 2] for i in range(0, len(lines), 3))


def test_lines_with_a_common_word_pair_are_not_compared(spark):
    lines = [[*words(15, i), "extraordinarily", "longwinded", *words(15, 100 + i)] for i in range(30)]
    assert marked(spark, lines) == []


def test_similar_lines_with_a_common_passage_need_not_all_be_compared(spark, monkeypatch):
    passage = [f"extraordinary{i}" for i in range(10)]
    lines = [[*"abcde", *passage, *"fghij"]] * 2 + [[*"klmn", f"x{i}", *passage, f"y{i}", *"opqr"] for i in range(30)]
    compared, open_pairs = [], line_dedup._open_pairs
    monkeypatch.setattr(line_dedup, "_open_pairs", lambda grouped: compared.append(open_pairs(grouped).count()) or open_pairs(grouped))
    got = dedup_lines(spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id long, text string"))
    assert sorted(r.document.doc_id for r in got.collect() if r.n_removed == 0) == [0, 2]
    assert compared == [0]


def test_lines_of_words_repeated_over_and_over_are_told_apart(spark, monkeypatch):
    lines = [["common"] * 100 + [f"word{i}"] * 100 + [f"other{i}"] * 100 for i in range(12)]
    compared, similar_pairs = [], line_dedup._similar_pairs
    monkeypatch.setattr(line_dedup, "_similar_pairs", lambda pairs, *rest: compared.append(pairs.count()) or similar_pairs(pairs, *rest))
    got = dedup_lines(spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id long, text string"))
    assert all(r.n_removed == 0 for r in got.collect())
    assert sum(compared) <= 3  # of 66 pairs that share a run of words


def test_marks_of_the_same_lines_count_once(spark):
    line = words(100, 9)
    assert len(marked(spark, [line, [*line[:50], "changed", *line[50:]]])) == 2


def test_marks_are_computed_and_shuffled_once(spark):
    lines = spark.createDataFrame([(i, 1, " ".join(words(40, i % 5))) for i in range(10)], "line_key long, n long, line string")
    kept = shared_marks(lines, lambda rows, name: rows)
    assert kept.count() > 0 and kept.collect()
    plan = kept._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Generate explode") == 1 and "ReusedExchange" in plan


def test_different_words_are_never_taken_for_one(spark):
    letter, seen = "xxhash64(w) & 16383", {}
    clash = spark.range(2000).selectExpr("concat('word', id) w").selectExpr("w", f"{letter} letter").collect()
    same = next((seen[r.letter], r.w) for r in clash if seen.setdefault(r.letter, r.w) != r.w)  # two words with one letter
    rows = [(1, f"one two three four {same[0]} first"), (2, f"one two three four {same[1]} second")]
    got = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.n_removed for r in got] == [0, 0]


def test_rows_given_twice_keep_their_lines(spark):
    rows = [(1, "only here\nshared line"), (1, "only here\nshared line"), (2, "another text\nshared line"), (2, "another text\nshared line"), (2, "shared line\na later version")]
    got = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.document.doc_id, r.kept_text, r.n_removed) for r in got) == [
        (1, "only here\nshared line", 0), (1, "only here\nshared line", 0), (2, "a later version", 1), (2, "another text", 1), (2, "another text", 1),
    ]


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(30, 16))
    rows = [(i, (base[i % 30] + rng.normal(size=16) * 0.05).tolist(), i % 2) for i in range(120)]
    rows += [(200, rows[0][1], 0), (201, None, 0), (202, [0.0] * 16, 0), (203, rows[0][1], None), (204, [math.nan] * 16, 0), (205, [math.inf] + [1.0] * 15, 0), (206, [None] + [1.0] * 15, 0)]
    good = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    links = [(a, b) for a, b in itertools.combinations(good, 2) if good[a][1] == good[b][1] and good[a][0] @ good[b][0] >= 0.93]
    low, count = components([r[0] for r in rows], links), {r[0]: 0 for r in rows}
    for a, b in links:
        count[a] += 1
        count[b] += 1
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sum(r.n_links for r in got) >= 0.98 * sum(count.values()) > 0
    assert {r.vec_id: r.component_id for r in got} == low
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0


def test_vectors_given_twice_and_of_several_lengths(spark):
    a, b = [1.0, 0.0, 0.0], [1.0, 0.0]
    rows = [(1, a, 0), (1, a, 0), (2, a, 0), (3, b, 0), (4, b, 1), (5, [1.0, 0.01], 0)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (3, 1, 3, True), (4, 0, 4, True), (5, 1, 3, False)]
