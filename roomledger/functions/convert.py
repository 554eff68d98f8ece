"""Column expressions that turn the feed's raw text into typed values.

Every converter takes a string ``Column`` and returns a typed ``Column`` built
only from Spark's built-in expressions, so a whole 96-column conversion stays
inside one projection, is compiled by whole-stage codegen and never leaves the
JVM.

The number rules delete formatting characters and then accept only text that a
strict pattern admits; anything else either fails the job (``on_error="fail"``,
the default of the load) or becomes NULL (``on_error="null"``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed before a number is read: space, dollar, comma, opening brace, percent.
NUMBER_FORMAT_CHARS = " $,{%"

# A signed run of decimal digits: what an int column may hold after formatting is removed.
INT_PATTERN = r"^[+-]?[0-9]+\z"

# A signed plain decimal number with an optional exponent: digits with an optional point and
# digits, or a point and digits.
DOUBLE_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A leading month/day/year date: 1-2 digit month and day, 4-digit year, then a non-digit or the end.
DATE_PREFIX_PATTERN = r"^[ \t]*([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})(?:[^0-9]|\z)"
DATE_FORMAT = "M/d/yyyy"

# Placeholder phrases removed from brace lists, in this order.
BRACE_LIST_PLACEHOLDERS = (
    "translation missing: en.hosting_amenity_49",
    "translation missing: en.hosting_amenity_50",
)

ON_ERROR_MODES = ("fail", "null")


# Characters stripped from both ends when a value is trimmed: everything up to U+0020.
CONTROL_CHARS = "".join(chr(i) for i in range(0x21))


def strip_control(c: Column) -> Column:
    """Strip every character up to U+0020 (spaces, tabs, line breaks) from both ends."""
    return F.btrim(c, F.lit(CONTROL_CHARS))


def _check_mode(on_error: str) -> None:
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, got {on_error!r}")


def _unreadable(c: Column, kind: str, name: str, on_error: str) -> Column:
    if on_error == "null":
        return F.lit(None)
    return F.raise_error(
        F.concat(F.lit(f"unreadable {kind} value in column {name}: '"), c, F.lit("'"))
    )


def to_decimal(c: Column, name: str = "?", on_error: str = "fail") -> Column:
    """Money and fraction text to double: ``$1,250.00`` -> 1250.0; NULL or blank -> 0.0."""
    _check_mode(on_error)
    trimmed = strip_control(c)
    digits = F.translate(trimmed, NUMBER_FORMAT_CHARS, "")
    parsed = F.when(digits.rlike(DOUBLE_PATTERN), digits.try_cast("double"))
    return (
        F.when(c.isNull() | (trimmed == ""), F.lit(0.0))
        .otherwise(F.coalesce(parsed, _unreadable(c, "decimal", name, on_error)))
        .cast("double")
    )


def to_int(c: Column, name: str = "?", on_error: str = "fail") -> Column:
    """Id, count and percent text to a 32-bit int: ``95%`` -> 95; NULL or blank -> 0."""
    _check_mode(on_error)
    trimmed = strip_control(c)
    digits = F.translate(trimmed, NUMBER_FORMAT_CHARS, "")
    parsed = F.when(digits.rlike(INT_PATTERN), digits.try_cast("int"))
    return (
        F.when(c.isNull() | (trimmed == ""), F.lit(0))
        .otherwise(F.coalesce(parsed, _unreadable(c, "int", name, on_error)))
        .cast("int")
    )


def to_coord(c: Column) -> Column:
    """Coordinate text to double; unreadable text (``unknown``, ``52,37``) -> NULL."""
    trimmed = strip_control(c)
    return F.when(trimmed.rlike(DOUBLE_PATTERN), trimmed.try_cast("double")).cast("double")


def to_date(c: Column) -> Column:
    """Leading month/day/year text to a date; impossible, ISO or two-digit-year dates -> NULL."""
    found = F.regexp_extract(c, DATE_PREFIX_PATTERN, 1)
    return F.try_to_date(F.nullif(found, F.lit("")), DATE_FORMAT)


def to_flag(c: Column) -> Column:
    """``t`` (any case, surrounding control characters ignored) -> true; anything else -> false."""
    return F.coalesce(F.lower(strip_control(c)) == F.lit("t"), F.lit(False))


def brace_list(c: Column) -> Column:
    """``{TV,"Cable TV"}`` -> ``TV,Cable TV`` with the two placeholder phrases removed.

    NULL or the empty string gives NULL; nothing is trimmed, commas of removed phrases stay.
    """
    out = F.translate(c, '{}"', "")
    for phrase in BRACE_LIST_PLACEHOLDERS:
        out = F.replace(out, F.lit(phrase), F.lit(""))
    return F.when(c.isNull() | (c == ""), F.lit(None).cast("string")).otherwise(out)


def bracket_list(c: Column) -> Column:
    """``['email', 'phone']`` -> ``email, phone``; NULL or the empty string gives NULL."""
    return F.when(c.isNull() | (c == ""), F.lit(None).cast("string")).otherwise(
        F.translate(c, "[]'", "")
    )


def text(c: Column) -> Column:
    """Text columns pass through unchanged."""
    return c


def convert(rule: str, c: Column, name: str = "?", on_error: str = "fail") -> Column:
    """Apply the conversion of ``rule`` to column ``c``."""
    if rule == "int":
        return to_int(c, name, on_error)
    if rule == "decimal":
        return to_decimal(c, name, on_error)
    if rule == "coord":
        return to_coord(c)
    if rule == "date":
        return to_date(c)
    if rule == "flag":
        return to_flag(c)
    if rule == "brace":
        return brace_list(c)
    if rule == "bracket":
        return bracket_list(c)
    if rule == "text":
        return text(c)
    raise ValueError(f"unknown column rule {rule!r}")


# Value a NULL raw cell takes before conversion, per rule (rules not listed keep NULL).
RAW_DEFAULTS = {"int": "0", "decimal": "0.0", "brace": "", "bracket": ""}


def fill_default(rule: str, c: Column) -> Column:
    """Replace a NULL raw cell by the default text of its rule; other values are unchanged."""
    default = RAW_DEFAULTS.get(rule)
    return c if default is None else F.coalesce(c, F.lit(default))


def trimmed_market(c: Column) -> Column:
    """Market as grouped by the reports: raw text trimmed of spaces, NULL kept."""
    return F.trim(c)


def list_tokens(c: Column) -> Column:
    """Split a comma-joined list into trimmed, non-empty tokens (NULL list -> NULL)."""
    return F.filter(F.transform(F.split(c, ","), lambda t: F.trim(t)), lambda t: t != "")


# ---- the same rules as Spark SQL text -------------------------------------------------------
#
# Building a column from SQL text costs one call into the JVM, against dozens for the same
# expression assembled function by function; for a 96-column projection that is the difference
# between milliseconds and about a second of planning per query. The text below states exactly
# the rules of the column functions above.


def sql_string(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly."""
    out = []
    for ch in value:
        if ch == "\\":
            out.append("\\\\")
        elif ch == "'":
            out.append("\\'")
        elif ord(ch) < 0x20 or ord(ch) == 0x7F:
            out.append(f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def _strip_sql(src: str) -> str:
    return f"btrim({src}, {sql_string(CONTROL_CHARS)})"


def _unreadable_sql(src: str, kind: str, name: str, on_error: str) -> str:
    if on_error == "null":
        return "NULL"
    prefix = sql_string(f"unreadable {kind} value in column {name}: '")
    return f"raise_error(concat({prefix}, {src}, {sql_string(chr(39))}))"


def _number_sql(src: str, kind: str, name: str, on_error: str) -> str:
    pattern, spark_type, zero = (
        (INT_PATTERN, "INT", "0") if kind == "int" else (DOUBLE_PATTERN, "DOUBLE", "CAST(0.0 AS DOUBLE)")
    )
    trimmed = _strip_sql(src)
    digits = f"translate({trimmed}, {sql_string(NUMBER_FORMAT_CHARS)}, '')"
    parsed = f"CASE WHEN {digits} RLIKE {sql_string(pattern)} THEN try_cast({digits} AS {spark_type}) END"
    fallback = _unreadable_sql(src, "decimal" if kind == "double" else kind, name, on_error)
    return (
        f"CAST(CASE WHEN {src} IS NULL OR {trimmed} = '' THEN {zero} "
        f"ELSE coalesce({parsed}, CAST({fallback} AS {spark_type})) END AS {spark_type})"
    )


def convert_sql(rule: str, src: str, name: str = "?", on_error: str = "fail") -> str:
    """Spark SQL text applying ``rule`` to the SQL expression ``src``; same results as ``convert``."""
    _check_mode(on_error)
    if rule == "int":
        return _number_sql(src, "int", name, on_error)
    if rule == "decimal":
        return _number_sql(src, "double", name, on_error)
    if rule == "coord":
        trimmed = _strip_sql(src)
        return f"CAST(CASE WHEN {trimmed} RLIKE {sql_string(DOUBLE_PATTERN)} THEN try_cast({trimmed} AS DOUBLE) END AS DOUBLE)"
    if rule == "date":
        found = f"regexp_extract({src}, {sql_string(DATE_PREFIX_PATTERN)}, 1)"
        return f"try_to_date(nullif({found}, ''), {sql_string(DATE_FORMAT)})"
    if rule == "flag":
        return f"coalesce(lower({_strip_sql(src)}) = 't', false)"
    if rule == "brace":
        out = f"translate({src}, {sql_string(chr(123) + chr(125) + chr(34))}, '')"
        for phrase in BRACE_LIST_PLACEHOLDERS:
            out = f"replace({out}, {sql_string(phrase)}, '')"
        return f"CASE WHEN {src} IS NULL OR {src} = '' THEN CAST(NULL AS STRING) ELSE {out} END"
    if rule == "bracket":
        return (
            f"CASE WHEN {src} IS NULL OR {src} = '' THEN CAST(NULL AS STRING) "
            f"ELSE translate({src}, {sql_string(chr(91) + chr(93) + chr(39))}, '') END"
        )
    if rule == "text":
        return src
    raise ValueError(f"unknown column rule {rule!r}")


def readable_sql(rule: str, src: str) -> str:
    """Spark SQL text that is true when the number ``rule`` can read ``src`` (NULL and blank can)."""
    trimmed = _strip_sql(src)
    digits = f"translate({trimmed}, {sql_string(NUMBER_FORMAT_CHARS)}, '')"
    if rule == "int":
        parsed = f"({digits} RLIKE {sql_string(INT_PATTERN)} AND try_cast({digits} AS INT) IS NOT NULL)"
    elif rule == "decimal":
        parsed = f"({digits} RLIKE {sql_string(DOUBLE_PATTERN)})"
    else:
        raise ValueError(f"rule {rule!r} has no readability check")
    return f"({src} IS NULL OR {trimmed} = '' OR {parsed})"
