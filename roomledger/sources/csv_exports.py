"""Received CSV exports: landing them as files and scanning them with Spark's CSV reader.

Exports are multi-line CSV (quoted fields hold commas, line breaks and doubled
quotes) and do not share one header: files order their columns differently,
lack some or carry extras. Spark's ``header`` option takes the first file's
header for every file, which would silently misplace values, so the scan reads
every record positionally and treats each file's first record as that file's
header. Columns are then picked by name per record, all with built-in array
expressions.

The reader runs in PERMISSIVE mode with a fixed number of string columns plus
``_corrupt_record``. A record whose field count differs from that number keeps
its raw text in ``_corrupt_record``; counting the commas outside quotes in it
gives the record's exact field count, which the validation needs to find
short and long records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
# The reader fails on records with more fields; broken ones may have many thousands.
MOST_FIELDS = 1 << 20
BOM = "\ufeff"
# A quoted field with doubled quotes inside; possessive quantifiers keep the matcher linear.
QUOTED_FIELD = '"(?:[^"]++|"")*+"'


# Record separators of the exports: each landed file sits under the folder of its own separator.
LINE_ENDINGS = (("crlf", "\r\n"), ("lf", "\n"))


def land_feed_files(feed_files: DataFrame, landing_dir: str, mode: str = "errorifexists") -> str:
    """Write each export's ``content`` as its own file under ``landing_dir/<ending>/file_id=<id>/``.

    Files are split by the line ending of their first line (``crlf`` or ``lf``),
    so that each folder is read with its exact record separator; a reader that
    guesses the separator would rewrite line breaks inside quoted fields. Each
    export is one row, so the task holding it writes the whole file and no
    content is shuffled; the text writer ends the file with one more separator,
    which the CSV reader skips as an empty line.
    """
    crlf = F.substring_index(F.col("content"), "\n", 1).endswith("\r")
    for name, sep in LINE_ENDINGS:
        part = feed_files.where(crlf if name == "crlf" else ~crlf)
        (
            part.select("file_id", "content")
            .write.mode(mode)
            .partitionBy("file_id")
            .option("lineSep", sep)
            .text(f"{landing_dir}/{name}")
        )
    return landing_dir


def landed_parts(landing_dir: str) -> list[tuple[str, str]]:
    """(folder, record separator) pairs of a landing folder written by ``land_feed_files``."""
    return [(f"{landing_dir}/{name}", sep) for name, sep in LINE_ENDINGS]


def _reader_schema(width: int) -> T.StructType:
    fields = [T.StructField(f"_c{i}", T.StringType()) for i in range(width)]
    return T.StructType(fields + [T.StructField(CORRUPT, T.StringType())])


def _read_part(spark: SparkSession, path: str, line_sep: str, width: int) -> DataFrame:
    return (
        spark.read.schema(_reader_schema(width))
        .option("header", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("lineSep", line_sep)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("maxColumns", MOST_FIELDS)
        .csv(path)
    )


def read_csv_records(spark: SparkSession, parts: list[tuple[str, str]], width: int) -> DataFrame:
    """Every CSV record of the given folders, positionally, header records included.

    ``parts`` pairs each folder with its record separator. Columns: ``_file``
    (source file), any partition columns of the folder layout, ``_seq``
    (increasing within a file, in record order), ``values`` (the first ``width``
    fields, NULL for empty fields) and ``n_fields`` (the record's exact field count).
    """
    raw = None
    for path, sep in parts:
        part = _read_part(spark, path, sep, width)
        part = part.select("*", F.col("_metadata.file_path").alias("_file"))
        raw = part if raw is None else raw.unionByName(part, allowMissingColumns=True)
    partition_cols = [c for c in raw.columns if c not in (CORRUPT, "_file") and not c.startswith("_c")]
    text = F.col(CORRUPT)
    outside_quotes = F.regexp_replace(text, QUOTED_FIELD, "")
    commas = F.length(outside_quotes) - F.length(F.replace(outside_quotes, F.lit(","), F.lit("")))
    # A multi-line file is never split, so ids grow in record order within each file.
    return raw.select(
        "_file",
        *partition_cols,
        F.monotonically_increasing_id().alias("_seq"),
        F.array(*[F.col(f"_c{i}") for i in range(width)]).alias("values"),
        F.when(text.isNull(), F.lit(width)).otherwise(commas + 1).cast("int").alias("n_fields"),
    )


def file_headers(records: DataFrame, width: int, names: list[str]) -> DataFrame:
    """Each file's header (first record, leading byte-order mark removed) and where ``names`` sit in it.

    ``_pos`` holds, per wanted name, its 1-based position in the header or 0 when
    the header lacks it. It is computed once per file, so records are later
    picked apart by integer index instead of searching the header per row.
    """
    first = records.groupBy("_file").agg(F.min_by(F.struct("values", "n_fields", "_seq"), F.col("_seq")).alias("h"))
    header = F.slice(F.col("h.values"), 1, F.least(F.col("h.n_fields"), F.lit(width)))
    cleaned = F.transform(
        header, lambda x, i: F.when(i == 0, F.regexp_replace(x, "^" + BOM, "")).otherwise(x)
    )
    located = first.select(
        "_file",
        cleaned.alias("header"),
        F.col("h._seq").alias("_header_seq"),
        F.col("h.n_fields").alias("_header_fields"),
    )
    positions = F.array(*[F.array_position(F.col("header"), F.lit(n)).cast("int") for n in names])
    return located.withColumn("_pos", positions)


def records_with_header(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Data records (header records removed) with their file's header and ``fields``.

    ``fields`` lists the record's values in the order of the names given to
    ``file_headers``, NULL where the file's header lacks a name.
    """
    joined = records.join(headers, on="_file", how="inner").where(F.col("_seq") != F.col("_header_seq"))
    fields = F.transform(
        F.col("_pos"), lambda p: F.when(p > 0, F.try_element_at(F.col("values"), p))
    )
    return joined.withColumn("fields", fields).drop("_header_seq", "_header_fields", "_pos")


def field(names: list[str], name: str):
    """The value of column ``name`` in a record carrying ``fields`` for ``names``."""
    return F.col("fields")[names.index(name)].alias(name)


def select_by_name(rows: DataFrame, names: list[str], wanted: list[str], keep: list[str] = ()) -> DataFrame:
    """Project records onto the string columns ``wanted`` (a subset of ``names``)."""
    return rows.select(*[F.col(k) for k in keep], *[field(names, n) for n in wanted])
