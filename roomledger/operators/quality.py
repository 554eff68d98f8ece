"""Data-quality reports on the raw feed: profiles, parse failures, duplicates, conflicts.

Profiles unpivot the wide feed into (column, value) pairs and aggregate once,
so each column's distinct count is a shuffle keyed by (column, value) rather
than one task per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomledger.functions import convert
from roomledger.functions.convert import sql_string, strip_control
from roomledger.operators.joins import join_null_safe
from roomledger.sources.intermediate import materialize
from roomledger.spec import ColumnSpec


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def unpivot_text(df: DataFrame, columns: list[str], name_col: str, value_col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per input row and column: the column's name and its value.

    Written as one ``explode`` of SQL text, so a wide table costs a single
    expression to build; the rows are produced in the same task, without a shuffle.
    """
    items = ", ".join(
        f"named_struct('{name_col}', {sql_string(c)}, '{value_col}', {_q(c)})" for c in columns
    )
    return df.select(*keep, F.expr(f"explode(array({items}))").alias("_p")).select(*keep, f"_p.{name_col}", f"_p.{value_col}")


def column_null_profile(raw: DataFrame, column_rules: DataFrame) -> DataFrame:
    """Rows, NULLs, blanks, distinct values and longest value (in code points) per raw column."""
    pairs = unpivot_text(raw, raw.columns, "column_name", "value")
    profile = pairs.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("nulls"),
        F.count(F.when(strip_control(F.col("value")) == "", F.lit(1))).alias("blanks"),
        F.count_distinct("value").alias("distinct_values"),
        F.max(F.char_length("value")).cast("int").alias("max_length"),
    )
    # The column spec is a fixed table of one row per feed column.
    positions = F.broadcast(
        column_rules.select(F.col("raw_name").alias("column_name"), F.col("position").cast("int"))
    )
    return profile.join(positions, on="column_name", how="left").select(
        "column_name", "position", "rows", "nulls", "blanks", "distinct_values", "max_length"
    )


def date_parse_failures(raw: DataFrame, spec: ColumnSpec) -> DataFrame:
    """Distinct non-blank raw date texts that convert to NULL, with their occurrences."""
    date_cols = [r.raw_name for r in spec.by_rule("date")]
    pairs = unpivot_text(raw, date_cols, "column_name", "raw_value")
    failed = pairs.where(
        F.col("raw_value").isNotNull()
        & (strip_control(F.col("raw_value")) != "")
        & convert.to_date(F.col("raw_value")).isNull()
    )
    return failed.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))


def coordinate_range_check(typed_with_raw: DataFrame) -> DataFrame:
    """Rows with a missing/unreadable coordinate or one outside -90..90 / -180..180.

    Expects typed ``latitude_formatted``/``longitude_formatted`` beside the raw
    ``latitude``/``longitude`` text.
    """
    lat, lon = F.col("latitude_formatted"), F.col("longitude_formatted")
    missing = lat.isNull() | lon.isNull()
    outside = (F.abs(lat) > 90) | (F.abs(lon) > 180)
    return typed_with_raw.where(missing | outside).select(
        "id_formatted",
        "scrape_id",
        "latitude",
        "longitude",
        F.when(missing, F.lit("missing")).otherwise(F.lit("out_of_range")).alias("reason"),
    )


def listings_dedup(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row (all columns equal, NULL equal to NULL); all columns kept."""
    return raw.dropDuplicates()


def _rows_of_repeated_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose keys occur more than once.

    The keys are counted on their own first, so that the wide text of all other rows, which
    are nearly all, is not grouped. NULL keys are equal to each other.
    """
    repeated = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    return join_null_safe(rows, repeated, keys)


def _row_digest(columns: list[str]) -> Column:
    """A SHA-256 digest of all columns, so that equal rows are found without shuffling their text; NULL is a value of its own."""
    fields = ", ".join(f"coalesce(concat(octet_length({_q(c)}), ':', {_q(c)}), '-')" for c in columns)
    return F.expr(f"sha2(concat({fields}), 256)")


def duplicate_rows_report(raw: DataFrame) -> DataFrame:
    """Distinct raw rows occurring at least twice, with their id, scrape and number of copies."""
    return (
        raw.select("id", "scrape_id", _row_digest(raw.columns).alias("_row"))
        .groupBy("id", "scrape_id", "_row")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("id", "scrape_id", "copies")
    )


def conflicting_scrape_rows(raw: DataFrame, spec: ColumnSpec) -> DataFrame:
    """Listing and scrape groups holding several distinct raw rows, with the columns that differ.

    A column differs within a group when the smallest and greatest hash of its values differ, which
    is map-side combinable. Only hashes are shuffled, not the text; that of NULL is a constant.
    """
    id_rule = spec.by_raw("id")
    ordered = [r.raw_name for r in spec if r.raw_name in raw.columns]
    ordered += [c for c in raw.columns if c not in ordered]
    hashes = [F.xxhash64(F.col(_q(c))).alias(f"_h{i}") for i, c in enumerate(ordered)]
    keys = ["id_formatted", "scrape_id"]
    hashed = raw.select(spec.typed_expr(id_rule, source=F.col("id")).alias("id_formatted"), "scrape_id", _row_digest(raw.columns).alias("_row"), *hashes)
    distinct_rows = _rows_of_repeated_keys(hashed, keys).dropDuplicates([*keys, "_row"])
    differs = [F.expr(f"min(_h{i}) <> max(_h{i})").alias(f"_d{i}") for i in range(len(ordered))]
    grouped = distinct_rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("distinct_rows"), *differs)
    names = ", ".join(f"CASE WHEN _d{i} THEN {sql_string(c)} END" for i, c in enumerate(ordered))
    return grouped.where(F.col("distinct_rows") > 1).select(
        *keys, "distinct_rows", F.expr(f"filter(array({names}), x -> x IS NOT NULL)").alias("differing_columns")
    )


def preview_rows(raw: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` raw rows by id read as an integer, scrape id, then price (NULL first)."""
    return (
        raw.orderBy(
            strip_control(F.col("id")).try_cast("long").asc_nulls_first(),
            F.col("scrape_id").asc_nulls_first(),
            F.col("price").asc_nulls_first(),
        )
        .limit(n)
        .select("id", "scrape_id", "price")
    )


# Rules a column may be proposed for, the first that fits wins, and the share of filled values that must fit.
PROPOSED_RULES = ("flag", "int", "decimal", "date", "brace", "bracket")
FITTING_PERCENT = 90


def fits_rule(rule: str, value: Column) -> Column:
    """Whether a filled value looks like one of ``rule``."""
    trimmed = strip_control(value)
    if rule == "flag":
        return F.lower(trimmed).isin("t", "f")
    if rule in ("int", "decimal"):
        return F.expr(convert.readable_sql(rule, "value"))
    if rule == "date":
        return convert.to_date(value).isNotNull()
    first, last = {"brace": "{}", "bracket": "[]"}[rule]
    return trimmed.startswith(first) & trimmed.endswith(last)


def column_rule_proposal(raw: DataFrame, column_rules: DataFrame) -> DataFrame:
    """Per raw column: its filled values, the rule that most of them fit, how many do, and the rule it has now.

    All columns are counted in one pass: each task keeps one row of counts per column, and only those are shuffled.
    """
    values = unpivot_text(raw, raw.columns, "raw_name", "value").withColumn("filled", F.coalesce(strip_control(F.col("value")) != "", F.lit(False)))
    counts = values.groupBy("raw_name").agg(
        F.count_if("filled").alias("filled"), *[F.count_if(F.col("filled") & fits_rule(r, F.col("value"))).alias(r) for r in PROPOSED_RULES]
    )
    fitting = [F.when((F.col("filled") > 0) & (F.col(r) * 100 >= F.col("filled") * FITTING_PERCENT), F.struct(F.lit(r).alias("rule"), F.col(r).alias("fitting"))) for r in PROPOSED_RULES]
    chosen = F.coalesce(*fitting, F.struct(F.lit("text").alias("rule"), F.col("filled").alias("fitting")))
    current = F.broadcast(column_rules.select("raw_name", F.col("rule").alias("current_rule")))  # one row per column
    return counts.withColumn("chosen", chosen).join(current, "raw_name", "left").select(
        "raw_name", "filled", F.col("chosen.rule").alias("proposed_rule"), "chosen.fitting", "current_rule"
    )


def feed_format_drift(raw: DataFrame, spec: ColumnSpec) -> DataFrame:
    """Per number, coordinate, date and flag column and scrape month, how its way of writing changed since the month before.

    A value's shape is its text with every run of digits as one 9; NULL is a shape too. ``drift`` is 0 for the same mix of
    shapes and 1 for none in common; ``new_values`` counts values of shapes that the month before lacks. The month
    before is the latest earlier one with rows. Columns have few shapes, so tasks combine nearly all rows before the shuffle.
    """
    columns = [r.raw_name for r in spec.by_rule("int", "decimal", "coord", "date", "flag")]
    month = F.concat(F.substring("scrape_id", 1, 4), F.lit("-"), F.substring("scrape_id", 5, 2))
    values = unpivot_text(raw.withColumn("_month", month), columns, "raw_name", "value", ("_month",))
    shape = F.regexp_replace("value", "[0-9]+", "9")
    counts = materialize(values.groupBy("raw_name", F.col("_month").alias("month"), shape.alias("shape")).agg(F.count("*").alias("n")), "shapes")
    in_order = Window.orderBy("month")  # one row per month
    months = counts.select("month").distinct().select("month", F.lag("month").over(in_order).alias("previous_month"), F.lead("month").over(in_order).alias("next_month"))
    totals = counts.groupBy("raw_name", "month").agg(F.sum("n").alias("total"))
    shares = counts.join(totals, ["raw_name", "month"]).join(months, "month").withColumn("share", F.col("n") / F.col("total"))
    # Each month's shares count for it and against the month after.
    now = shares.where("previous_month is not null").select("raw_name", "month", "previous_month", "shape", "share", "n", F.lit(False).alias("before"))
    then = shares.where("next_month is not null").select("raw_name", "next_month", "month", "shape", -F.col("share"), F.lit(0), F.lit(True))
    changes = now.union(then).groupBy("raw_name", "month", "previous_month", "shape").agg(F.sum("share").alias("change"), F.sum("n").alias("n"), F.bool_or("before").alias("known"))
    return changes.groupBy("raw_name", "month", "previous_month").agg(
        (F.sum(F.abs("change")) / 2).alias("drift"), F.sum(F.when(~F.col("known"), F.col("n")).otherwise(0)).alias("new_values")
    )
