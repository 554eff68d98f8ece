"""Loading received CSV exports: validate each file, then type and publish the accepted ones.

A file is *counted* when it is the first arrival of its file name (earliest
``exported_at``, then lowest ``file_id``); later copies are resent duplicates.
A counted file is *accepted* when its header has every column of the spec and
none of its int or decimal cells is unreadable. Only accepted files give rows;
rejected files are quarantined with their reason, and every file gets an
audit row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.functions import convert
from roomledger.operators.lists import amenity_mapping
from roomledger.sources import csv_exports
from roomledger.sources.tables import publishing, qualified
from roomledger.spec import ColumnSpec
from roomledger.workspace import ensure_database, new_run_dir


@dataclass
class ScannedExports:
    """Records of landed exports (header records removed), each file's header, and the picked names.

    Every record carries ``fields``: its values for ``names`` in that order.
    """

    records: DataFrame
    headers: DataFrame
    names: list[str]

    def field(self, name: str):
        return csv_exports.field(self.names, name)

    def field_sql(self, name: str) -> str:
        return f"fields[{self.names.index(name)}]"


def scan_landed(
    spark: SparkSession, landing_dir: str, names: list[str], width: int | None = None
) -> ScannedExports:
    """Scan exports landed by ``land_feed_files``; ``file_id`` comes from the folder layout.

    The CSV text is parsed once: the positional records are written as Parquet
    next to the landed files and every later step (headers, checks, typing)
    reads that. The reader's width starts a little above the number of wanted
    names; a file whose header is wider is detected and the scan repeated with
    the width of the widest header, so no header name is ever cut off. Records with more
    fields than that, such as broken ones, only lose the surplus.
    """
    width = width or len(names) + 16
    parsed = csv_exports.read_csv_records(spark, csv_exports.landed_parts(landing_dir), width)
    records = materialize_records(parsed, f"{landing_dir}/_records_w{width}")
    headers = csv_exports.file_headers(records, width, names)
    widest = headers.agg(F.max("_header_fields")).first()[0] or 0
    if widest > width:
        return scan_landed(spark, landing_dir, names, widest)
    with_header = csv_exports.records_with_header(records, headers)
    file_ids = records.select("_file", F.col("file_id").cast("long").alias("file_id")).distinct()
    headers = headers.join(file_ids, on="_file", how="inner")
    return ScannedExports(with_header.withColumn("file_id", F.col("file_id").cast("long")), headers, list(names))


def materialize_records(parsed: DataFrame, folder: str) -> DataFrame:
    """Write parsed records as Parquet (replacing ``folder``) and read them back."""
    parsed.write.mode("overwrite").parquet(folder)
    return parsed.sparkSession.read.parquet(folder)


def first_arrivals(feed_files: DataFrame) -> DataFrame:
    """For every file, the id of the first arrival of its file name (itself if it is the first)."""
    first = feed_files.groupBy("file_name").agg(
        F.min_by(F.col("file_id"), F.struct("exported_at", "file_id")).alias("first_id")
    )
    return feed_files.select("file_id", "file_name").join(first, on="file_name", how="inner")


def validate_exports(feed_files: DataFrame, scanned: ScannedExports, spec: ColumnSpec) -> DataFrame:
    """One row per received file: record counts, header gaps, ragged records, malformed numbers, duplicates."""
    raw_names = F.array(*[F.lit(n) for n in spec.raw_names])
    # Unreadable number cells of a record, summed as one SQL expression.
    checks = [
        f"CASE WHEN {convert.readable_sql(r.rule, scanned.field_sql(r.raw_name))} THEN 0 ELSE 1 END"
        for r in spec.by_rule("int", "decimal")
    ]
    malformed_cells = F.expr(" + ".join(checks) or "0")
    per_file = scanned.records.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("n_fields") < F.size("header"), F.lit(1))).alias("short_records"),
        F.count(F.when(F.col("n_fields") > F.size("header"), F.lit(1))).alias("long_records"),
        F.sum(malformed_cells).alias("malformed_values"),
    )
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    firsts = first_arrivals(feed_files)
    out = (
        feed_files.select("file_id", "file_name")
        .join(scanned.headers.select("file_id", "header"), on="file_id", how="left")
        .join(per_file, on="file_id", how="left")
        .join(firsts.select("file_id", "first_id"), on="file_id", how="left")
        .select(
            "file_id",
            "file_name",
            F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"),
            F.array_sort(F.array_except(raw_names, header)).alias("missing_columns"),
            F.array_sort(F.array_except(header, raw_names)).alias("extra_columns"),
            F.coalesce(F.col("short_records"), F.lit(0)).cast("long").alias("short_records"),
            F.coalesce(F.col("long_records"), F.lit(0)).cast("long").alias("long_records"),
            F.coalesce(F.col("malformed_values"), F.lit(0)).cast("long").alias("malformed_values"),
            F.when(F.col("first_id") != F.col("file_id"), F.col("first_id")).cast("long").alias("duplicate_of"),
        )
    )
    return out.withColumn(
        "accepted",
        (F.size("missing_columns") == 0) & (F.col("malformed_values") == 0) & F.col("duplicate_of").isNull(),
    )


def rejection_reason():
    """Why a file was not loaded, from its validation row."""
    return F.concat_ws(
        "; ",
        F.when(F.col("duplicate_of").isNotNull(), F.concat(F.lit("resent copy of file "), F.col("duplicate_of"))),
        F.when(
            F.size("missing_columns") > 0,
            F.concat(F.lit("missing columns: "), F.array_join("missing_columns", ", ")),
        ),
        F.when(
            F.col("malformed_values") > 0,
            F.concat(F.lit("malformed numbers: "), F.col("malformed_values").cast("string")),
        ),
    )


def typed_export_rows(scanned: ScannedExports, validation: DataFrame, spec: ColumnSpec) -> DataFrame:
    """Typed rows of the accepted files, with their file id first."""
    accepted = validation.where("accepted").select("file_id")
    rows = scanned.records.join(accepted, on="file_id", how="left_semi")
    return rows.select("file_id", *[spec.typed_expr(r, source=scanned.field_sql(r.raw_name)) for r in spec])


@dataclass
class FeedLoad:
    listings: DataFrame
    mapping: DataFrame
    audit: DataFrame
    quarantine: DataFrame


def load_exports(
    feed_files: DataFrame,
    scanned: ScannedExports,
    spec: ColumnSpec,
    database: str,
    listings_table: str = "feed_listings",
    mapping_table: str = "feed_amenity_mapping",
    audit_table: str = "feed_file_audit",
    quarantine_table: str = "feed_quarantine",
) -> FeedLoad:
    """Validate, type and publish: listings and mapping replaced, audit and quarantine replaced."""
    spark = feed_files.sparkSession
    ensure_database(spark, database)
    validation = validate_exports(feed_files, scanned, spec)
    with publishing(spark, database) as stage:
        audit = stage(validation, audit_table)
        quarantine = audit.where(~F.col("accepted")).select("file_id", "file_name", rejection_reason().alias("reason"))
        stage(quarantine, quarantine_table)
        stage(amenity_mapping(stage(typed_export_rows(scanned, audit, spec), listings_table)), mapping_table)
    return FeedLoad(
        spark.table(qualified(database, listings_table)),
        spark.table(qualified(database, mapping_table)),
        spark.table(qualified(database, audit_table)),
        spark.table(qualified(database, quarantine_table)),
    )


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """The CSV file at ``path``, or all files in and below that folder, one row each, as received exports.

    Each file is an export of its own, named by its full path.
    """
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    name = F.col("_metadata.file_path")
    return files.select(
        F.xxhash64(name).alias("file_id"),
        name.alias("file_name"),
        F.col("_metadata.file_modification_time").alias("exported_at"),
        F.col("value").alias("content"),
    )


def load_export_folder(spark: SparkSession, path: str, spec: ColumnSpec, database: str, **table_names: str) -> FeedLoad:
    """Load the CSV exports at ``path``, a file or a folder; ``table_names`` are those of ``load_exports``."""
    feed = read_export_files(spark, path)
    landing = csv_exports.land_feed_files(feed, new_run_dir(spark, "export-landing"))
    return load_exports(feed, scan_landed(spark, landing, spec.raw_names), spec, database, **table_names)
