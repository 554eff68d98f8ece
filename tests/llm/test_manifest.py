"""Manifests against a tree built in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from roomledger.llm.merkle_manifest import folded, merkle_manifest

COLUMNS = ["doc_id", "source", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes):
    """Root and, per node, the siblings on both sides from the lowest level up."""
    proofs, owners = [([], []) for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, owned = [], []
        for i in range(0, len(nodes), 3):
            run = nodes[i : i + 3]
            for k in range(len(run)):
                for own in owners[i + k]:
                    proofs[own][0].append("".join(run[:k]))
                    proofs[own][1].append("".join(run[k + 1 :]))
            above.append(digest(*run))
            owned.append(sum(owners[i : i + 3], []))
        nodes, owners = above, owned
    return nodes[0], proofs


def expected(rows):
    groups = {}
    for row in set(rows):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    subroots, own = [], []
    for name in names:
        rows = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        subroot, proofs = tree([leaf(r) for r in rows])
        subroots.append(subroot)
        own.append(list(zip(rows, proofs, strict=True)))
    root, above = tree(subroots)
    return {(r[0], leaf(r), subroot, root, (*p[0], *a[0]), (*p[1], *a[1])) for subroot, a, docs in zip(subroots, above, own, strict=True) for r, p in docs}


def found(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumns({"tree": F.lit(1), "hash": F.lit("x")})
    return merkle_manifest(docs, COLUMNS, **options)


@pytest.mark.parametrize("block_levels", [1, 2, 8])
def test_manifest_equals_plain_tree(spark, block_levels):
    rng = random.Random(3)
    ids = [*range(40), *[rng.randint(-(1 << 62), 1 << 62) for _ in range(12)], *range(90_000, 90_030), -1, -64, -65]
    rows = [(i, rng.choice(["web", "web", "web", "é", "Z", "", None]), f"text {i}") for i in ids]
    rows += [(5, "web", "another version"), (5, "web", None), (5, "web", None), (None, "web", "no id"), (None, None, None), (7, "single", "\n" * 9)]
    got = found(spark, rows, block_levels=block_levels)
    assert {(r.doc_id, r.leaf, r.subroot, r.root, tuple(r.left), tuple(r.right)) for r in got.collect()} == expected(rows)


def test_only_unchanged_documents_lead_to_the_root(spark):
    proofs = found(spark, [(i, "ab"[i % 2], f"text {i}") for i in range(30)])
    assert proofs.where(folded(F.col("leaf")) == F.col("root")).count() == 30
    assert proofs.where(folded(F.sha2("leaf", 256)) == F.col("root")).count() == 0


def test_single_documents_and_empty_tables(spark):
    one = found(spark, [(1, None, "only")]).first()
    assert one.leaf == one.subroot == one.root and one.left == []
    assert {r.root for r in found(spark, [(1, "a", "x"), (1, "b", "x")]).collect()} == {digest(leaf((1, "a", "x")), leaf((1, "b", "x")))}
    assert found(spark, []).count() == 0
