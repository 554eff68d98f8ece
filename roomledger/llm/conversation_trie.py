"""Conversations that begin alike, as a trie of their shared beginnings.

Each distinct sequence of first turns is a node, so a model that caches what it has read needs each node's last
turn only once. What a whole subtree saves comes from an Euler tour: every node is entered and left once, by arcs that
form one linked list. The list is ranked by joins: half of its elements, chosen by hash, absorb their
successors, until so few are left that one task can walk them; then the absorbed ones get their sums back.
A subtree's total is the difference of the sums at its two arcs. No step follows a branch level by level,
so deep and bushy tries cost the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.llm.numbering import numbered
from roomledger.sources.intermediate import materialize

# Elements of a list that one task may walk.
WALKED = 1 << 16
# Turns of a conversation, and ids of a list of endings, that one window or row holds.
TURN_BITS, ENDING_BITS = 12, 10
# The children of a node are ordered in so many groups, so that no task holds all of them.
SIBLING_GROUPS = 4096


class Trie(NamedTuple):
    """``nodes``, and which conversations end at them: ``conv_id`` and ``depth`` of the node, with up to 1024 ids a row by ``block``."""

    nodes: DataFrame
    endings: DataFrame


def _walk(weights: list[str]):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        follows = dict(zip(rows["id"], rows["next"], strict=True))
        own = dict(zip(rows["id"], rows[weights].itertuples(index=False, name=None), strict=True))
        at, sums, found = next(iter(follows.keys() - set(follows.values()))), (0,) * len(weights), []
        while at is not None:
            found.append((at, *sums))
            sums = tuple(a + b for a, b in zip(sums, own[at], strict=True))
            at = follows[at]
        return pd.DataFrame(found)

    return run


def list_sums(elements: DataFrame, weights: list[str], walked: int = WALKED) -> DataFrame:
    """For every element (text ``id`` and ``next``, null at the end) of one linked list, the sums of ``weights`` before it."""
    rounds: list[DataFrame] = []
    while elements.count() > walked:
        leads = lambda name, turn=len(rounds): F.xxhash64(F.lit(turn), name) % 2 == 0
        absorbs = leads("id") & F.col("next").isNotNull() & ~leads("next")
        heads = elements.where(absorbs).select(F.col("id").alias("into"), F.col("next").alias("id"), *[F.col(w).alias(f"{w}_before") for w in weights])
        absorbed = materialize(heads.join(elements.where(~leads("id")), "id"), "absorbed")
        merged = absorbed.select(F.col("into").alias("id"), "next", *[(F.col(w) + F.col(f"{w}_before")).alias(w) for w in weights])
        elements = materialize(elements.where(~absorbs).join(absorbed.select("id"), "id", "left_anti").unionByName(merged), "list")
        rounds.append(absorbed)
    schema = ", ".join(["id string", *[f"{w} long" for w in weights]])
    found = elements.groupBy().applyInPandas(_walk(weights), schema)
    for absorbed in reversed(rounds):
        leaders = found.select(F.col("id").alias("into"), *[F.col(w).alias(f"{w}_leader") for w in weights])
        sums = [(F.col(f"{w}_leader") + F.col(f"{w}_before")).alias(w) for w in weights]
        found = materialize(found.unionByName(absorbed.join(leaders, "into").select("id", *sums)), "list-sums")
    return found


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row for each conversation and number of first turns (from 1), with 128 bits that name these turns and those before the last."""
    at = numbered(turns, ["conv"], [F.asc_nulls_first("turn"), "role", "a", "b"]).withColumn("block", F.shiftright("at", TURN_BITS))
    marked = at.withColumns({"a": F.xxhash64("at", "a", "b"), "b": F.xxhash64(F.lit(1), "at", "a", "b")})
    inside = Window.partitionBy("conv", "block").orderBy("at")
    earlier = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = marked.groupBy("conv", "block").agg(F.bit_xor("a").alias("all_a"), F.bit_xor("b").alias("all_b"))
    blocks = blocks.select("conv", "block", *[F.coalesce(F.bit_xor(f"all_{k}").over(earlier), F.lit(0)).alias(f"start_{k}") for k in "ab"])
    keys = {f"key_{k}": F.bit_xor(k).over(inside) for k in "ab"}
    joined = marked.withColumns(keys).join(blocks, ["conv", "block"])
    whole = {k: F.col(f"key_{k}").bitwiseXOR(F.col(f"start_{k}")) for k in "ab"}
    above = {k: whole[k].bitwiseXOR(F.col(k)) for k in "ab"}
    return joined.select("conv", (F.col("at") + 1).alias("depth"), F.struct(whole["a"].alias("a"), whole["b"].alias("b")).alias("key"), F.struct(above["a"].alias("a"), above["b"].alias("b")).alias("above"), "size")


def _tour(nodes: DataFrame) -> DataFrame:
    """The arcs into (+) and out of (-) every node in the order of an Euler tour, with the leaves and savings that each arc enters."""
    enter, leave = lambda name: F.concat(F.lit("+"), name), lambda name: F.concat(F.lit("-"), name)
    children = nodes.where("parent is not null").select("parent", "name", F.expr(f"pmod(xxhash64(name), {SIBLING_GROUPS})").alias("group"))
    groups = children.groupBy("parent", "group").agg(F.min("name").alias("first"))
    groups = groups.withColumn("following", F.lead("first").over(Window.partitionBy("parent").orderBy("group")))
    sibling = F.lead("name").over(Window.partitionBy("parent", "group").orderBy("name"))
    after = children.withColumn("sibling", sibling).join(groups, ["parent", "group"])
    exits = after.select(leave(F.col("name")).alias("id"), F.coalesce(enter(F.coalesce("sibling", "following")), leave(F.col("parent"))).alias("next"))
    exits = exits.union(nodes.where("parent is null").select(leave(F.col("name")), F.lit(None).cast("string")))
    first = groups.groupBy(F.col("parent").alias("name")).agg(F.min_by("first", "group").alias("child"))
    entries = nodes.join(first, "name", "left").select(
        enter(F.col("name")).alias("id"), F.coalesce(enter(F.col("child")), leave(F.col("name"))).alias("next"),
        F.col("child").isNull().cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
    )
    return entries.unionByName(exits.select("*", F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved")))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, walked: int = WALKED) -> Trie:
    """The trie of the conversations in ``turns`` (conv_id, turn, role, text); ``conversations`` may name more, without turns.

    Turns follow each other by number, null first; equal numbers by role and then by content, and repeated rows
    are turns of their own. A null role or text counts as empty. Rows without a conv_id belong to no conversation.

    One row per node, named by ``depth`` and ``conv_id``, its smallest member. ``parent_conv_id`` names the node
    above it; ``n_leaves`` and ``saved_tokens`` cover its subtree. ``saved_tokens`` counts UTF-8 bytes of last texts
    for each member but one. Without conversations there are no nodes; otherwise the root has depth 0.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    narrow = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv"), "turn", role.alias("role"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"), F.octet_length(text).cast("long").alias("size"),
    )
    prefixes = _prefixes(narrow)
    named = narrow.select("conv")
    if conversations is not None:
        named = named.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    zero = F.lit(0).cast("long")
    none = F.struct(zero.alias("a"), zero.alias("b"))
    roots = named.distinct().select("conv", zero.alias("depth"), none.alias("key"), F.lit(None).cast("struct<a:bigint,b:bigint>").alias("above"), zero.alias("size"))
    prefixes = materialize(prefixes.union(roots), "prefixes")

    nodes = prefixes.groupBy("depth", "key").agg(F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"), F.max("above").alias("above"), F.max("size").alias("size"))
    nodes = materialize(nodes, "nodes")
    name = F.concat_ws(":", "depth", "conv_id")
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(above, ["depth", "above"], "left").withColumns({"name": name, "parent": F.when(F.col("depth") > 0, F.concat_ws(":", F.col("depth") - 1, "parent_conv_id"))})
    nodes = materialize(nodes.drop("above"), "named-nodes")

    sums = list_sums(materialize(_tour(nodes), "tour"), ["leaves", "saved"], walked)
    total = lambda kind: F.sum(F.when(F.col("id").startswith("+"), -F.col(kind)).otherwise(F.col(kind)))
    sums = sums.groupBy(F.expr("substr(id, 2)").alias("name")).agg(total("leaves").alias("n_leaves"), total("saved").alias("saved_tokens"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    described = nodes.join(sums, "name").join(children, "name", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"), "n_leaves", "saved_tokens"
    )

    last = prefixes.groupBy("conv").agg(F.max(F.struct("depth", "key")).alias("last")).select("conv", "last.*")
    blocks = last.groupBy("depth", "key", F.shiftright("conv", ENDING_BITS).alias("block")).agg(F.sort_array(F.collect_list("conv")).alias("ended"))
    return Trie(described, blocks.join(nodes.select("depth", "key", "conv_id"), ["depth", "key"]).select("conv_id", "depth", "block", "ended"))


def ending_digests(endings: DataFrame) -> DataFrame:
    """SHA-256, per node, of the ids of the conversations that end there, ascending and joined by commas.

    The ids pass through the hash in a stream, so a node at which very many end needs no more memory than others.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for conv, depth, ids in batch.itertuples(index=False, name=None):
                if node != (conv, depth):
                    if node is not None:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (conv, depth), hashlib.sha256(ids.encode())
                else:
                    digest.update(f",{ids}".encode())
            yield pd.DataFrame(done, columns=["conv_id", "depth", "sha256"])
        if node is not None:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=["conv_id", "depth", "sha256"])

    ordered = endings.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "block")
    return ordered.select("conv_id", "depth", F.array_join(F.col("ended").cast("array<string>"), ",")).mapInPandas(run, "conv_id long, depth long, sha256 string")
