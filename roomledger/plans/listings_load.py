"""The whole listings load: raw feed in, typed listings and amenity mapping tables out.

Order of work, chosen so that a bad feed never damages what is published:

1. type every row in one projection (unreadable numbers raise here);
2. write the typed rows to a staging table: this is the only full pass over
   the feed, and it either completes or fails before anything is replaced;
3. build the amenity mapping from the staged table (a narrow explode of three
   Parquet columns, not a second pass over the raw feed) into its own staging
   table;
4. swap both staging tables in by rename and append one audit row.

The staged table plays the part of a cache: it feeds both outputs, but it lives
in the shared warehouse folder, so it survives lost executors and does not need
the typed rows to fit in executor memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.operators.lists import amenity_mapping
from roomledger.operators.typed import check_feed_columns, type_listings
from roomledger.sources.tables import publishing, qualified
from roomledger.spec import ColumnSpec
from roomledger.workspace import ensure_database


@dataclass
class LoadedTables:
    listings: DataFrame
    mapping: DataFrame
    audit: DataFrame


def load_audit(raw: DataFrame, typed: DataFrame, mapping: DataFrame) -> DataFrame:
    """One row comparing the raw and typed tables' column and row counts, plus mapping rows.

    Column counts come from the schemas (names are not compared); the three row
    counts come from one aggregation over the union of the three inputs, so the
    audit is a single job whose partial counts combine map-side.
    """
    tagged = (
        raw.select(F.lit(1).alias("_r"), F.lit(0).alias("_t"), F.lit(0).alias("_m"))
        .unionByName(typed.select(F.lit(0).alias("_r"), F.lit(1).alias("_t"), F.lit(0).alias("_m")))
        .unionByName(mapping.select(F.lit(0).alias("_r"), F.lit(0).alias("_t"), F.lit(1).alias("_m")))
    )
    raw_cols, typed_cols = len(raw.columns), len(typed.columns)
    return tagged.agg(
        F.lit(raw_cols).cast("int").alias("raw_columns"),
        F.lit(typed_cols).cast("int").alias("typed_columns"),
        F.lit(raw_cols == typed_cols).alias("columns_match"),
        F.coalesce(F.sum("_r"), F.lit(0)).cast("long").alias("raw_rows"),
        F.coalesce(F.sum("_t"), F.lit(0)).cast("long").alias("typed_rows"),
        F.coalesce(F.sum("_m"), F.lit(0)).cast("long").alias("mapping_rows"),
    )


def load_listings(
    raw: DataFrame,
    spec: ColumnSpec,
    database: str,
    listings_table: str = "listings",
    mapping_table: str = "amenity_mapping",
    audit_table: str = "load_audit",
    on_error: str = "fail",
) -> LoadedTables:
    """Type ``raw`` by ``spec`` and fully refresh the listings and amenity mapping tables.

    The database is created if missing. A rerun replaces both tables; it never
    appends. Only the two named tables (and this load's own staging tables) are
    dropped or written, plus one appended row in the audit table.
    """
    spark = raw.sparkSession
    check_feed_columns(raw, spec)
    ensure_database(spark, database)
    typed = type_listings(raw, spec, on_error)

    with publishing(spark, database) as stage:
        stage(amenity_mapping(stage(typed, listings_table)), mapping_table)

    listings = spark.table(qualified(database, listings_table))
    mapping = spark.table(qualified(database, mapping_table))
    audit = load_audit(raw, listings, mapping)
    (
        audit.withColumn("listings_table", F.lit(f"{database}.{listings_table}"))
        .withColumn("loaded_at", F.current_timestamp())
        .write.format("parquet")
        .mode("append")
        .saveAsTable(qualified(database, audit_table))
    )
    return LoadedTables(listings, mapping, spark.table(qualified(database, audit_table)))
