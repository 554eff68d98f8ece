"""A manifest that proves which documents a dataset holds: a Merkle tree for each group, and one over the groups.

The place of a leaf is its rank in a bitmap of its group's ids. Bitmaps are kept as words of 64 ids, without
the empty ones, and merged before any row moves; a directory holds the rows before each word. So no task sorts or
holds a group. Blocks of leaves are then placed in slots by their rank and reduced several levels at once,
and only their tops go on.

Proofs are built from the root down: a block gets the siblings above it once and adds those within it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomledger.llm.numbering import numbered
from roomledger.sources.intermediate import materialize

FANOUT = 3
# A block is reduced by one call and holds at most 3 ** 8 nodes.
BLOCK_LEVELS = 8
# A window over directory entries holds at most 2 ** 10 of them.
DIRECTORY_BITS = 10
# Ids have words between -2 ** 57 and 2 ** 57; rows without an id come before all others.
NO_ID_WORD = -(1 << 57) - 1
NODE = "tree string, pos long, total long, hash string"


def leaf_hash(*columns: Column) -> Column:
    """SHA-256 of the values, each with its length in bytes before it; a null counts as ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _levels(total: int) -> int:
    levels = 0
    while total > 1:
        total, levels = -(-total // FANOUT), levels + 1
    return levels


def _reduce(nodes: pd.DataFrame, block_levels: int) -> list[list[str]]:
    """The levels of a block, from its own nodes to its top."""
    slots = np.empty(len(nodes), dtype=object)
    slots[nodes["pos"].to_numpy() % FANOUT**block_levels] = nodes["hash"].to_numpy()
    levels = [slots.tolist()]
    for _ in range(min(block_levels, _levels(int(nodes["total"].iloc[0])))):
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(below), FANOUT)])
    return levels


def _block_top(block_levels: int) -> Callable:
    def run(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
        total = -(-int(nodes["total"].iloc[0]) // FANOUT**block_levels)
        return pd.DataFrame([(key[0], key[1], total, _reduce(nodes, block_levels)[-1][0])])

    return run


def _block_proofs(block_levels: int) -> Callable:
    def run(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        left, right = [], []
        levels = _reduce(nodes, block_levels)[:-1]
        for at in nodes["pos"] % FANOUT**block_levels:
            before, after = [], []
            for level in levels:
                start = at - at % FANOUT
                before.append("".join(level[start:at]))
                after.append("".join(level[at + 1 : start + FANOUT]))
                at //= FANOUT
            left.append([*before, *above["left"].iloc[0]])
            right.append([*after, *above["right"].iloc[0]])
        return nodes.assign(left=left, right=right, subroot=above["subroot"].iloc[0])

    return run


def _block(block_levels: int) -> Column:
    return F.expr(f"pos div {FANOUT**block_levels}")


def _climb(nodes: DataFrame, block_levels: int) -> list[DataFrame]:
    """Tables of nodes from the given ones to the tops of all trees."""
    tables, highest = [nodes], nodes.agg(F.max("total")).first()[0] or 0
    while highest > 1:
        highest = -(-highest // FANOUT**block_levels)
        below = tables[-1].select("tree", "pos", "total", "hash")
        tables.append(materialize(below.groupBy("tree", _block(block_levels)).applyInPandas(_block_top(block_levels), NODE), "tree-nodes"))
    return tables


def _descend(tables: list[DataFrame], tops: DataFrame, block_levels: int) -> DataFrame:
    """Add to the nodes of the lowest table their siblings up to the root; ``tops`` holds those of the tops."""
    proofs = tops
    for nodes in reversed(tables[:-1]):
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        blocks = nodes.groupBy("tree", _block(block_levels)).cogroup(proofs.groupBy("tree", "pos"))
        proofs = blocks.applyInPandas(_block_proofs(block_levels), f"{schema}, left array<string>, right array<string>, subroot string")
    return proofs


def _rows_before(words: DataFrame, low: int, high: int) -> DataFrame:
    """Add to each entry (tree, word, rows) the rows of its tree in smaller words, and the tree's total."""
    first = lambda *keys: F.coalesce(F.sum("rows").over(Window.partitionBy(*keys).orderBy("word").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    if high - low < 1 << DIRECTORY_BITS:
        return words.withColumns({"before": first("tree"), "total": F.sum("rows").over(Window.partitionBy("tree"))})
    grouped = words.withColumn("group", F.shiftright("word", DIRECTORY_BITS))
    groups = grouped.groupBy("tree", F.col("group").alias("word")).agg(F.sum("rows").alias("rows"))
    above = _rows_before(groups, low >> DIRECTORY_BITS, high >> DIRECTORY_BITS)
    above = above.select("tree", F.col("word").alias("group"), F.col("before").alias("start"), "total")
    return grouped.withColumn("before", first("tree", "group")).join(above, ["tree", "group"]).withColumn("before", F.col("before") + F.col("start")).drop("group", "start")


def _placed(leaves: DataFrame) -> DataFrame:
    """Add to each leaf (tree, id, version) its place in its tree, by id and version, and the tree's size.

    The id becomes text, as pandas would round large numbers in a column with nulls.
    """
    word, bit = F.coalesce(F.shiftright("id", 6), F.lit(NO_ID_WORD)), F.expr("cast(coalesce(id, 0) & 63 as int)")
    leaves = leaves.withColumns({"word": word, "bit": bit})
    words = materialize(
        leaves.groupBy("tree", "word", "version").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
        .groupBy("tree", "word").agg(F.collect_list("bits").alias("bitmaps"), F.sum(F.bit_count("bits")).alias("rows")),
        "id-bitmaps",
    )
    low, high = words.agg(F.min("word"), F.max("word")).first()
    rank = F.expr("before + aggregate(bitmaps, 0L, (n, bits) -> n + bit_count(bits & ~shiftleft(-1L, bit))) + version")
    return leaves.join(_rows_before(words, low or 0, high or 0), ["tree", "word"]).withColumn("pos", rank).withColumn("id", F.col("id").cast("string")).drop("word", "bit", "version", "bitmaps", "rows", "before")


def merkle_manifest(
    docs: DataFrame, columns: list[str], id_col: str = "doc_id", group_col: str = "source", keep: tuple[str, ...] = (), block_levels: int = BLOCK_LEVELS
) -> DataFrame:
    """One row per document: its id, leaf, the root of its group and of the dataset, and its proof.

    A leaf is the ``leaf_hash`` of ``columns``. The leaves of a group follow each other by id, and the groups
    by name (null first). Every three neighbours are hashed together until one node is left. ``left`` and
    ``right`` hold, from the leaf up, the siblings on either side: see ``folded``.

    A row given several times is one leaf. Different rows under one id are leaves of their own, ordered by
    hash, and rows without an id come first. The text columns of ``keep`` are passed on; no other column is.
    """
    tree = F.coalesce(F.concat(F.lit("+"), F.col(group_col).cast("string")), F.lit(""))
    versions = F.sort_array(F.collect_set(F.struct(leaf_hash(*[F.col(c) for c in columns]).alias("hash"), *keep)))
    leaves = docs.groupBy(tree.alias("tree"), F.col(id_col).cast("long").alias("id")).agg(versions.alias("versions"))
    leaves = materialize(leaves.select("tree", "id", F.posexplode("versions").alias("version", "row")).select("tree", "id", "version", "row.*"), "leaves")
    groups = _climb(materialize(_placed(leaves), "placed-leaves"), block_levels)

    named = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "hash")
    count = F.lit(groups[-1].count()).cast("long").alias("total")
    top = _climb(materialize(numbered(named, ["tree"], ["name"], "pos").select("*", count), "groups"), block_levels)
    root = top[-1].select("hash").first()
    nothing = F.array().cast("array<string>")
    start = top[-1].select("*", nothing.alias("left"), nothing.alias("right"), F.lit("").alias("subroot"))
    proofs = _descend(top, start, block_levels)
    tops = proofs.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("pos"), "left", "right", F.col("hash").alias("subroot"))
    if len(groups) == 1:
        proofs = groups[0].join(tops.drop("pos"), "tree")
    else:
        proofs = _descend(groups, tops, block_levels)
    return proofs.select(F.col("id").cast("long").alias(id_col), F.col("hash").alias("leaf"), "subroot", F.lit(root and root[0]).cast("string").alias("root"), "left", "right", *keep)


def folded(leaf: Column) -> Column:
    """The root that a leaf and the siblings of its row lead to. It is the dataset's root only for an unchanged document."""
    return F.aggregate(F.arrays_zip("left", "right"), leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))
