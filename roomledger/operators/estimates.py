"""Sketches, medians, outliers and per-market samples of the current listings.

Distinct counts use HyperLogLog++ and quantiles Greenwald-Khanna summaries:
fixed-size, mergeable buffers combined map-side, so the memory of a group does
not grow with its rows. The exact median of the outlier report keeps one count
per distinct price of a group, not one entry per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.functions.convert import trimmed_market
from roomledger.operators.joins import join_null_safe
from roomledger.operators.markets import scrape_month

# HyperLogLog++ relative standard deviation: 1% keeps every estimate well inside 5%.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_listings_by_market(typed: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct listings per market and scrape month."""
    return (
        typed.select(
            trimmed_market(F.col("market")).alias("market"),
            scrape_month(F.col("scrape_id")).alias("month"),
            "id_formatted",
        )
        .groupBy("market", "month")
        .agg(F.approx_count_distinct("id_formatted", rsd).cast("long").alias("approx_listings"))
    )


def approx_price_quantiles_by_market(current: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Priced listings and approximate median and 90th-percentile price per market."""
    q = F.percentile_approx("price_formatted", [0.5, 0.9], accuracy)
    return (
        current.where(F.col("price_formatted") > 0)
        .select(trimmed_market(F.col("market")).alias("market"), "price_formatted")
        .groupBy("market")
        .agg(F.count(F.lit(1)).alias("priced"), q.alias("_q"))
        .select("market", "priced", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def price_outliers(current: DataFrame, factor: float = 3.0) -> DataFrame:
    """Priced listings above ``factor`` times or below 1/``factor`` of their market and room type median."""
    priced = current.where(F.col("price_formatted") > 0).select(
        "id_formatted",
        trimmed_market(F.col("market")).alias("market"),
        "room_type",
        F.col("price_formatted").alias("price"),
    )
    medians = priced.groupBy("market", "room_type").agg(F.median("price").alias("median_price"))
    joined = join_null_safe(priced, medians, ["market", "room_type"])
    return joined.where(
        (F.col("price") > F.col("median_price") * factor) | (F.col("price") < F.col("median_price") / factor)
    ).select("id_formatted", "market", "room_type", "price", "median_price")


def _uniform_key(seed: int):
    """A reproducible pseudo-random number in [0, 1) per listing, from the seed and the id."""
    h = F.xxhash64(F.lit(seed), F.col("id_formatted"))
    return (F.abs(h % F.lit(1 << 52)) / F.lit(float(1 << 52))).cast("double")


# Random keys are cut into this many equal buckets per market when drawing samples.
SAMPLE_BUCKETS = 1 << 16


def sample_listings_by_market(
    current: DataFrame, fraction: float = 0.1, seed: int = 42, buckets: int = SAMPLE_BUCKETS
) -> DataFrame:
    """Exactly ceil(fraction * n) listings of every market with n listings, uniformly at random.

    Each listing gets a seeded random key in [0, 1); a market's sample is its
    listings with the smallest keys (ties by id), so every subset of that size is
    equally likely. No step ranks a whole market:

    1. count listings per market and key bucket (a map-side combined aggregation
       into at most ``buckets`` rows per market);
    2. on that small table, find per market the bucket where the running count
       reaches the sample size;
    3. keep every listing below that bucket and rank only the listings inside it,
       about n / ``buckets`` of them.
    """
    keyed = current.select(
        "id_formatted", trimmed_market(F.col("market")).alias("market"), _uniform_key(seed).alias("_u")
    ).withColumn("_b", F.floor(F.col("_u") * F.lit(buckets)).cast("int"))
    counts = keyed.groupBy("market", "_b").agg(F.count(F.lit(1)).alias("_c"))
    by_bucket = Window.partitionBy("market").orderBy("_b")
    running = counts.select(
        "market",
        "_b",
        F.sum("_c").over(by_bucket.rowsBetween(Window.unboundedPreceding, 0)).alias("_upto"),
        F.sum("_c").over(Window.partitionBy("market")).alias("_n"),
    ).withColumn("_k", F.ceil(F.col("_n") * F.lit(fraction)).cast("long"))
    # The cut bucket of each market and how many listings below it are taken whole.
    cut = (
        running.where(F.col("_upto") >= F.col("_k"))
        .groupBy("market")
        .agg(F.min_by(F.struct("_b", "_upto", "_k"), F.col("_b")).alias("_cut"))
        .select("market", F.col("_cut._b").alias("_cut_b"), F.col("_cut._k").alias("_k"), F.col("_cut._upto").alias("_upto"))
    )
    cut_counts = join_null_safe(cut, counts, ["market"]).where(F.col("_b") == F.col("_cut_b")).select(
        "market", "_cut_b", "_k", (F.col("_upto") - F.col("_c")).alias("_below")
    )
    placed = join_null_safe(keyed, cut_counts, ["market"])
    whole = placed.where(F.col("_b") < F.col("_cut_b")).select("id_formatted", "market")
    edge = placed.where(F.col("_b") == F.col("_cut_b"))
    ranked = edge.withColumn(
        "_r", F.row_number().over(Window.partitionBy("market").orderBy("_u", "id_formatted"))
    )
    partial = ranked.where(F.col("_r") <= F.col("_k") - F.col("_below")).select("id_formatted", "market")
    return whole.unionByName(partial)
