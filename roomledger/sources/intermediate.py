"""Intermediate tables of jobs, kept where every executor can read them."""

from __future__ import annotations

import atexit

from pyspark.sql import DataFrame, SparkSession

from roomledger.workspace import new_run_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``materialize`` made in this application."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def _remove_at_exit(spark: SparkSession, path: str) -> None:
    if spark.sparkContext._jsc is not None:
        remove_folder(spark, path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: a lost executor costs no recomputation of earlier
    stages. The folder is new, and goes when the application ends.
    """
    return materialize_at(df, name)[0]


def materialize_at(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Like ``materialize``; also returns the folder, for callers that remove it earlier."""
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    atexit.register(_remove_at_exit, spark, path)
    table = spark.read.schema(df.schema).parquet(path)
    # Lets Spark drop the shuffle files that only this table needed. The first call frees what still refers to them.
    for _ in range(2):
        spark.sparkContext._jvm.System.gc()
        spark.range(1).count()
    return table, path


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists in whatever store its path names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)
