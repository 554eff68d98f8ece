"""Tables that streams fill batch by batch, independent of catalog and application.

Structured Streaming replays a micro-batch after a failure with the same batch
id and the same data. Each batch owns one folder of a table, named after the run
and the batch, so a replay replaces exactly what it wrote before. A run is the life
of one checkpoint: its id is stored there, and a new checkpoint is a new run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def run_id(spark: SparkSession, checkpoint: str) -> str:
    """The id of the run that ``checkpoint`` belongs to; made on first use."""
    path = f"{checkpoint}/run"
    files = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if not files.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(files):
        spark.createDataFrame([("r" + uuid.uuid4().hex[:12],)], "value string").coalesce(1).write.mode("overwrite").text(path)
    return spark.read.text(path).first()[0]


def write_batch(df: DataFrame, folder: str, run: str, batch: int | str) -> DataFrame:
    """Write a batch of a table (replacing it on a replay) and read it back."""
    path = f"{folder}/batch={run}-{batch}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_table(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All batches of a table with a column ``batch``; an empty table is made on first use."""
    spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch=none")
    return spark.read.schema(f"{schema}, batch string").parquet(folder)

