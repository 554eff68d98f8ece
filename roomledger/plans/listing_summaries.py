"""Stored monthly summaries from which distinct listings of any period are estimated.

A summary is a HyperLogLog sketch of the listing ids of one market and month. Sketches of several months merge into
that of the whole period, so a listing seen in many of them counts once and the feed is not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.functions.convert import trimmed_market
from roomledger.operators.markets import scrape_month
from roomledger.sources.intermediate import materialize
from roomledger.sources.tables import overwrite_partitions, qualified

# 2 ** 14 registers: a standard error below one percent, in at most 16 KB.
SKETCH_BITS = 14


def update_listing_summaries(typed: DataFrame, database: str, table: str) -> DataFrame:
    """Add rows to the summaries in ``database.table``, whatever their order; returns the table.

    Only the months that the rows belong to are rewritten. Rows that were added before change nothing.
    """
    spark = typed.sparkSession
    new = typed.groupBy(trimmed_market(F.col("market")).alias("market"), scrape_month(F.col("scrape_id")).alias("month")).agg(
        F.hll_sketch_agg("id_formatted", F.lit(SKETCH_BITS)).alias("listings")
    )
    if spark.catalog.tableExists(f"{database}.{table}"):
        new = materialize(new, "new-summaries")
        stored = spark.table(qualified(database, table)).join(new.select("month").distinct(), "month", "left_semi")
        merged = stored.unionByName(new).groupBy("market", "month").agg(F.hll_union_agg("listings").alias("listings"))
        new = materialize(merged, "merged-summaries")  # a table may not be overwritten while it is read
    overwrite_partitions(new, database, table, "month")
    spark.catalog.refreshTable(f"{database}.{table}")
    return spark.table(qualified(database, table)).select("market", "month", "listings")


def rolling_distinct_listings(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Per market and month with rows, the distinct listings of that month and the ``months - 1`` before it, estimated."""
    first = F.to_date(F.concat("month", F.lit("-01")))
    later = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    spread = summaries.select("market", "month", "listings", later.alias("after")).select(
        "market", F.date_format(F.add_months(first, F.col("after")), "yyyy-MM").alias("month"), "listings", (F.col("after") == 0).alias("own")
    )
    return (
        spread.groupBy("market", "month")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("listings")).alias("approx_listings"), F.bool_or("own").alias("present"))
        .where("present")
        .drop("present")
    )
