"""Tries of conversations against dictionaries of all beginnings. The turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from roomledger.llm.conversation_trie import conversation_trie, ending_digests, list_sums
from roomledger.llm.numbering import numbered

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(talks):
    members = {}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    nodes = {}
    for start, own in members.items():
        below = [s for s in members if s[: len(start)] == start]
        parents = {s[:-1] for s in members if s}
        ends = ",".join(str(c) for c in sorted(own) if len(talks[c]) == len(start))
        nodes[min(own), len(start)] = (
            min(members[start[:-1]]) if start else None, len(own), sum(len(s) == len(start) + 1 for s in below), sum(s not in parents for s in below),
            sum((len(members[s]) - 1) * len(s[-1][1].encode()) for s in below if s), hashlib.sha256(ends.encode()).hexdigest() if ends else None,
        )
    return nodes


def found(trie):
    digests = {(r.conv_id, r.depth): r.sha256 for r in ending_digests(trie.endings).collect()}
    return {(r.conv_id, r.depth): (*r[2:], digests.get((r.conv_id, r.depth))) for r in trie.nodes.collect()}


@pytest.mark.parametrize("walked", [1 << 16, 20])
def test_trie_equals_plain_dictionaries(spark, walked):
    rng = random.Random(4)
    talks = {conv: [(rng.choice(["user", "assistant", ""]), rng.choice(["é", "yes", ""])) for _ in range(rng.randrange(5))] for conv in [*range(60), 5000, -7, 1 << 60]}
    talks |= {100 + i: [("user", "the same")] * 3 for i in range(30)} | {300: [("user", str(i)) for i in range(40)]}
    rows = [(conv, k - 1 if k else None, role or None, text or None) for conv, turns in talks.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    everyone = spark.createDataFrame([(conv,) for conv in talks], "conv_id long")
    assert found(conversation_trie(spark.createDataFrame([*rows, (None, 1, "user", "whose?")], SCHEMA), everyone, walked)) == plain_trie(talks)


def test_repeated_turns_count_and_no_turns_give_no_trie(spark):
    again = [(1, 0, "user", "hello"), (1, 0, "user", "hello"), (2, 0, "user", "hello")]
    assert found(conversation_trie(spark.createDataFrame(again, SCHEMA))) == plain_trie({1: [("user", "hello")] * 2, 2: [("user", "hello")]})
    assert found(conversation_trie(spark.createDataFrame([], SCHEMA))) == {}


def test_list_sums_and_numbers(spark):
    order = random.Random(1).sample(range(500), 500)
    rows = [(str(a), None if b is None else str(b), a) for a, b in zip(order, [*order[1:], None], strict=True)]
    got = {int(r.id): r.w for r in list_sums(spark.createDataFrame(rows, "id string, next string, w long"), ["w"], 50).collect()}
    assert got == {a: sum(order[:i]) for i, a in enumerate(order)}
    places = numbered(spark.createDataFrame([(i % 3 // 2, i) for i in range(300)], "k long, v long"), ["k"], ["v"]).collect()
    assert sorted((r.k, r.at) for r in places) == [(0, i) for i in range(200)] + [(1, i) for i in range(100)]
    assert all(r.at == (r.v // 3 if r.k else r.v - r.v // 3) for r in places)
