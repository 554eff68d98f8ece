"""Amenity reports over the current listings: counts, frequencies, top-k, itemsets, rules.

Tokens are the trimmed, non-empty parts of ``amenities_formatted``. Frequent
itemsets are found by size: each task counts the candidates of one size in its
baskets, held as bits, and only the counts are shuffled. The work thus grows with the
baskets. The driver holds the frequent sets, whose number depends on the support, not on the baskets.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.functions.convert import list_tokens, trimmed_market
from roomledger.operators.lists import distinct_tokens
from roomledger.sources.intermediate import materialize

MIN_SUPPORT = 0.05
MIN_CONFIDENCE = 0.2


def amenity_count_per_listing(current: DataFrame) -> DataFrame:
    """Non-empty amenity tokens per listing, repeats counted; 0 for a NULL or empty list."""
    return current.select(
        "id_formatted",
        "name",
        F.coalesce(F.array_size(list_tokens(F.col("amenities_formatted"))), F.lit(0)).cast("long").alias("amenity_count"),
    )


def amenity_frequency(current: DataFrame) -> DataFrame:
    """Listings offering each amenity and their share of listings with an amenity list."""
    listed = current.where(F.col("amenities_formatted").isNotNull())
    offered = listed.select(
        "id_formatted", F.explode(distinct_tokens(F.col("amenities_formatted"))).alias("token")
    )
    per_token = offered.groupBy("token").agg(F.count(F.lit(1)).alias("listings"))
    # The denominator of every share: one number, counted map-side and returned to the driver.
    total = listed.count()
    return per_token.select(
        "token", "listings", (F.col("listings") / F.lit(float(total))).alias("share")
    )


def amenity_top_by_market(current: DataFrame, k: int = 10) -> DataFrame:
    """The k amenities offered by most listings in each market (ties: token ascending)."""
    offered = current.select(
        trimmed_market(F.col("market")).alias("market"),
        F.explode(distinct_tokens(F.col("amenities_formatted"))).alias("token"),
    )
    counts = offered.groupBy("market", "token").agg(F.count(F.lit(1)).alias("listings"))
    w = Window.partitionBy("market").orderBy(F.col("listings").desc(), F.col("token").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("market", F.col("rank").cast("int").alias("rank"), "token", "listings")
    )


def amenity_baskets(current: DataFrame) -> DataFrame:
    """One basket of distinct amenity tokens per listing with a non-NULL list (possibly empty)."""
    return current.where(F.col("amenities_formatted").isNotNull()).select(
        F.coalesce(distinct_tokens(F.col("amenities_formatted")), F.array().cast("array<string>")).alias("items")
    )


def _larger_sets(sets: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Sets with one item more, all of whose subsets of the given size are among ``sets``."""
    known, lasts = set(sets), defaultdict(list)
    for items in sorted(sets):
        lasts[items[:-1]].append(items[-1])
    joined = ((*start, a, b) for start, ends in lasts.items() for a, b in combinations(ends, 2))
    return [items for items in joined if all(items[:i] + items[i + 1 :] in known for i in range(len(items) - 2))]


def _supports(baskets: DataFrame, sets: list[tuple[int, ...]], n_items: int) -> dict[int, int]:
    """In how many baskets of item numbers each set is contained, by its place in ``sets``."""
    wanted = np.array(sets, dtype=np.int32)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(len(wanted), dtype=np.int64)
        for batch in batches:
            has = np.zeros((n_items, len(batch)), dtype=bool)
            for at, items in enumerate(batch["items"]):
                has[items, at] = True
            bits = np.packbits(has, axis=1)
            for start in range(0, len(wanted), 1000):
                part = wanted[start : start + 1000]
                both = bits[part[:, 0]]
                for column in part.T[1:]:
                    both &= bits[column]
                found[start : start + 1000] += np.bitwise_count(both).sum(axis=1, dtype=np.int64)
        yield pd.DataFrame({"place": np.arange(len(wanted)), "n": found})

    counts = baskets.mapInPandas(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    return {r.place: r.n for r in counts.collect()}


def frequent_sets(baskets: DataFrame, min_support: float) -> tuple[DataFrame, int]:
    """The frequent sets as (items, support), items ascending, and the number of baskets."""
    spark = baskets.sparkSession
    baskets = materialize(baskets, "baskets")
    total = baskets.count()
    least = max(1, math.ceil(min_support * total))
    counts = baskets.select(F.explode("items").alias("item")).groupBy("item").count().where(F.col("count") >= least).collect()
    names = sorted(r["item"] for r in counts)
    support = {r["item"]: r["count"] for r in counts}
    found = [([name], support[name]) for name in names]
    numbers = spark.createDataFrame(list(enumerate(names)), "number int, item string")
    number_of = numbers.agg(F.map_from_entries(F.collect_list(F.struct("item", "number"))).alias("number_of"))
    numbered = baskets.crossJoin(F.broadcast(number_of)).select(F.expr("filter(transform(items, i -> try_element_at(number_of, i)), n -> n is not null)").alias("items"))
    numbered = materialize(numbered.where("size(items) > 1"), "numbered-baskets")
    sets = _larger_sets([(i,) for i in range(len(names))])
    while sets:
        supports = _supports(numbered, sets, len(names))
        sets = [(items, supports.get(place, 0)) for place, items in enumerate(sets)]
        frequent = [(items, n) for items, n in sets if n >= least]
        found += [([names[i] for i in items], n) for items, n in frequent]
        sets = _larger_sets([items for items, _ in frequent])
    return spark.createDataFrame(found, "items array<string>, support long"), total


def amenity_frequent_itemsets(current: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Token sets contained in at least ``min_support`` of the listings with an amenity list."""
    sets, _ = frequent_sets(amenity_baskets(current), min_support)
    return sets.select("items", F.size("items").cast("int").alias("size"), "support")


def amenity_association_rules(
    current: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Rules antecedent -> one amenity with support, confidence and lift, from frequent sets."""
    sets, total = frequent_sets(amenity_baskets(current), min_support)
    whole = sets.where("size(items) > 1").select("items", "support", F.explode("items").alias("consequent"))
    whole = whole.select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", F.col("support").alias("n"))
    single = sets.where("size(items) = 1").select(F.element_at("items", 1).alias("consequent"), F.col("support").alias("n_consequent"))
    rules = whole.join(sets.toDF("antecedent", "n_antecedent"), "antecedent").join(single, "consequent")
    confidence = F.col("n") / F.col("n_antecedent")
    return rules.where(confidence >= min_confidence).select(
        "antecedent",
        "consequent",
        (F.col("n") / F.lit(float(total))).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("n_consequent") / F.lit(float(total)))).alias("lift"),
    )
