"""Keeping the listing state table current with batch upserts.

The state table holds one typed row per listing: the winner under the
current-state rule (latest scrape, then greatest price, then greatest 30-day
availability). Merging new feed rows takes, per listing, the winner of its
stored row and its new rows, so the merge is commutative and idempotent: a
rerun over the same input leaves the table unchanged, and late rows never
displace a newer scrape. The table is partitioned into hash buckets of the
listing id, and a merge rewrites only the buckets its listings fall in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from roomledger.operators.current import latest_listing_state
from roomledger.sources.tables import qualified, restore_bucketed_table, upsert_bucketed_table
from roomledger.workspace import ensure_database

# Buckets of a new state table. A merge rewrites whole buckets, so choose a number that
# keeps one at about a gigabyte; it stays the same for the life of a table.
STATE_BUCKETS = 64


def merge_listing_state(
    typed: DataFrame, database: str, table: str, scratch: str, buckets: int = STATE_BUCKETS, location: str | None = None
) -> DataFrame:
    """Upsert the typed rows into ``database.table``: update changed listings, insert new ones.

    With ``location`` the table's files lie there, and an application whose catalog
    does not know the table finds it again.
    """
    spark = typed.sparkSession
    ensure_database(spark, database)
    if location:
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in typed.schema)
        restore_bucketed_table(spark, database, table, location, schema)
    # Written once: the winners are read again to find and to replace the stored rows.
    latest_listing_state(typed).write.mode("overwrite").parquet(f"{scratch}/incoming")
    winners = incoming = spark.read.schema(typed.schema).parquet(f"{scratch}/incoming")
    if spark.catalog.tableExists(f"{database}.{table}"):
        stored = spark.table(qualified(database, table)).select(*incoming.columns)
        touched = stored.join(incoming.select("id_formatted"), on="id_formatted", how="left_semi")
        latest_listing_state(touched.unionByName(incoming)).write.mode("overwrite").parquet(f"{scratch}/winners")
        winners = spark.read.schema(typed.schema).parquet(f"{scratch}/winners")
    upsert_bucketed_table(winners, database, table, "id_formatted", buckets, f"{scratch}/merged", location)
    spark.catalog.refreshTable(f"{database}.{table}")
    return spark.table(qualified(database, table)).drop("_bucket")
