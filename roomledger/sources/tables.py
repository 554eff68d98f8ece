"""Reading the feed tables and publishing results as catalog tables.

Publishing is a full refresh that never leaves the target half-written: the
new rows are first written to a staging table (any unreadable value fails the
job there, while the old table is untouched), and only then do the two swap names.
Where the files lie in an object store, a rename copies them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.workspace import ensure_database

FEED_TABLES = ("listing_rows", "feed_files", "column_rules")


def read_feed_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def qualified(database: str, table: str) -> str:
    for part in (database, table):
        if not part.replace("_", "").isalnum():
            raise ValueError(f"names must be alphanumeric or underscore: {part!r}")
    return f"`{database}`.`{table}`"


def stage_table(df: DataFrame, database: str, table: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` to a fresh staging table next to ``table``; returns the staging table name.

    A failing write removes its own staging table and leaves everything else as it was.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    staging = f"{table}__staging_{uuid.uuid4().hex[:10]}"
    writer = df.write.format("parquet").mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.saveAsTable(qualified(database, staging))
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {qualified(database, staging)}")
        raise
    return staging


def swap_in(spark: SparkSession, database: str, staging: str, table: str) -> None:
    """Replace ``table`` (rows and schema) by the staging table written by ``stage_table``.

    The old table is set aside first and dropped last. If the new one cannot take its
    name, the old one gets it back.
    """
    aside = f"{table}__old_{uuid.uuid4().hex[:10]}"
    replaces = spark.catalog.tableExists(f"{database}.{table}")
    if replaces:
        spark.sql(f"ALTER TABLE {qualified(database, table)} RENAME TO {qualified(database, aside)}")
    try:
        spark.sql(f"ALTER TABLE {qualified(database, staging)} RENAME TO {qualified(database, table)}")
    except Exception:
        if replaces:
            spark.sql(f"ALTER TABLE {qualified(database, aside)} RENAME TO {qualified(database, table)}")
        raise
    if replaces:
        spark.sql(f"DROP TABLE {qualified(database, aside)}")
    # Plans cached under the old table's name must list the new files.
    spark.catalog.refreshTable(f"{database}.{table}")


@contextmanager
def publishing(spark: SparkSession, database: str) -> Iterator[Callable[..., DataFrame]]:
    """Publish several tables together: ``stage(rows, table)`` writes each and returns it as staged.

    At the end of the block they take their names one after another. If anything fails before or
    then, no staging table stays behind, and tables not yet replaced remain as they were.
    """
    staged: dict[str, str] = {}

    def stage(df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
        staged[table] = stage_table(df, database, table, partition_by)
        return spark.table(qualified(database, staged[table]))

    try:
        yield stage
        for table in list(staged):
            swap_in(spark, database, staged[table], table)
            del staged[table]
    finally:
        for staging in staged.values():
            spark.sql(f"DROP TABLE IF EXISTS {qualified(database, staging)}")


def publish_table(df: DataFrame, database: str, table: str, partition_by: list[str] | None = None) -> DataFrame:
    """Full refresh of ``database.table`` with ``df``; returns the published table."""
    spark = df.sparkSession
    with publishing(spark, database) as stage:
        stage(df, table, partition_by)
    return spark.table(qualified(database, table))


def read_table_sql(spark: SparkSession, database: str, table: str) -> DataFrame:
    """All rows of a published table, read through SQL by its qualified name."""
    return spark.sql(f"SELECT * FROM {qualified(database, table)}")


def overwrite_partitions(df: DataFrame, database: str, table: str, partition_col: str) -> None:
    """Write ``df`` into a table partitioned by ``partition_col``, replacing only the partitions it holds.

    The table is created on first use with dynamic partition overwrite as its own
    option, so every later overwrite replaces exactly the partitions present in
    the new rows, whatever the session's default. Rows are sorted by the
    partition column inside each task, so a task writes its partitions one after
    another instead of keeping a file open per partition.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    name = qualified(database, table)
    data_cols = [c for c in df.columns if c != partition_col]
    ordered = df.select(*[f"`{c}`" for c in data_cols], f"`{partition_col}`")
    if not spark.catalog.tableExists(f"{database}.{table}"):
        # A new table is created with its first rows in one write.
        (
            ordered.sortWithinPartitions(partition_col)
            .write.format("parquet")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_col)
            .saveAsTable(name)
        )
        return
    ordered.sortWithinPartitions(partition_col).write.insertInto(name, overwrite=True)


def bucket_of(key_col: str, buckets: int):
    """Stable bucket of a key, used to rewrite only the parts of a large state table a batch touches."""
    return F.pmod(F.xxhash64(F.col(key_col)), F.lit(buckets)).cast("int")


BUCKETS_PROPERTY = "roomledger.buckets"


def table_buckets(spark: SparkSession, database: str, table: str) -> int | None:
    """The bucket count a bucketed table was created with (NULL for other tables)."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {qualified(database, table)}").collect()
    found = [r["value"] for r in rows if r["key"] == BUCKETS_PROPERTY]
    return int(found[0]) if found else None


def restore_bucketed_table(spark: SparkSession, database: str, table: str, location: str, schema: str) -> None:
    """Register a table whose files another application left at ``location``."""
    ensure_database(spark, database)
    files = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    there = files.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(files)
    if there and not spark.catalog.tableExists(f"{database}.{table}"):
        name = qualified(database, table)
        spark.sql(
            f"CREATE TABLE {name} ({schema}, _bucket INT) USING parquet OPTIONS (partitionOverwriteMode 'dynamic') "
            f"PARTITIONED BY (_bucket) LOCATION '{location}'"
        )
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        buckets = spark.read.text(f"{location}-buckets").first()[0]
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{BUCKETS_PROPERTY}' = '{buckets}')")


def upsert_bucketed_table(
    updates: DataFrame, database: str, table: str, key: str, buckets: int, scratch: str, location: str | None = None
) -> None:
    """Replace rows of a large table partitioned into ``_bucket`` by ``key``.

    ``buckets`` applies when the table is created and is stored with it; later
    upserts use the stored count. Only the buckets holding updated keys are
    rewritten: their surviving rows plus the updates are first written to
    ``scratch`` (a table may not be overwritten while it is read), then swapped
    in with dynamic partition overwrite. Each bucket's rows are brought together
    first, so the number of files follows the number of buckets. With ``location``
    the files lie there and stay when the table is dropped.
    """
    spark = updates.sparkSession
    ensure_database(spark, database)
    name = qualified(database, table)
    if not spark.catalog.tableExists(f"{database}.{table}"):
        # A new table: the updates are its whole content, nothing to merge with.
        upd = updates.withColumn("_bucket", bucket_of(key, buckets)).repartition("_bucket")
        writer = upd.write.format("parquet").option("partitionOverwriteMode", "dynamic").partitionBy("_bucket")
        if location:  # an application that restores the table must know how its keys were dealt
            spark.createDataFrame([(str(buckets),)], "buckets string").coalesce(1).write.mode("overwrite").text(f"{location}-buckets")
        (writer.option("path", location) if location else writer).saveAsTable(name)
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{BUCKETS_PROPERTY}' = '{buckets}')")
        return
    buckets = table_buckets(spark, database, table) or buckets
    upd = updates.withColumn("_bucket", bucket_of(key, buckets))
    old = spark.table(name)
    touched = upd.select("_bucket").distinct()
    kept = old.join(touched, on="_bucket", how="left_semi").join(upd.select(key), on=key, how="left_anti")
    kept.unionByName(upd.select(*old.columns)).write.mode("overwrite").parquet(scratch)
    merged = spark.read.parquet(scratch)
    merged.select(*old.columns).repartition("_bucket").write.insertInto(name, overwrite=True)
