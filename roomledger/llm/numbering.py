"""Numbering the rows of groups that may be too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomledger.sources.intermediate import materialize


def numbered(rows: DataFrame, keys: list[str], order: list[str | Column], name: str = "at") -> DataFrame:
    """Add each row's place in its group, from 0, by ``order``. Keys must not be null.

    Rows are spread over ranges of keys and order, so a large group is numbered by several tasks;
    the rows that earlier ranges hold of a group are added afterwards.
    """
    parts = materialize(rows.repartitionByRange(*keys, *order).withColumn("_part", F.spark_partition_id()), "ranges")
    own = F.row_number().over(Window.partitionBy("_part", *keys).orderBy(*order))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.groupBy("_part", *keys).agg(F.count("*").alias("_rows")).withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    return parts.withColumn(name, own).join(before.drop("_rows"), ["_part", *keys]).withColumn(name, F.col(name) - 1 + F.col("_before")).drop("_part", "_before")
