"""Spec-driven projections of the raw feed: defaults, typed columns, output order.

All of them are single narrow projections: no shuffle, no Python evaluation.
Catalyst collapses them into one ``Project`` and prunes the conversions a
downstream query does not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.functions import convert
from roomledger.spec import ColumnSpec


def _q(name: str) -> str:
    return f"`{name}`"


def check_feed_columns(raw: DataFrame, spec: ColumnSpec) -> None:
    """Fail early, with the missing names, when the feed lacks columns of the spec."""
    present = set(raw.columns)
    missing = [n for n in spec.raw_names if n not in present]
    if missing:
        raise ValueError(f"feed lacks {len(missing)} column(s) of the spec: {', '.join(missing)}")


def fill_null_defaults(raw: DataFrame, spec: ColumnSpec) -> DataFrame:
    """Replace NULL raw cells by their rule's default text ('0', '0.0' or '').

    Every column is kept in input order; columns outside the spec and columns whose
    rule has no default pass through unchanged.
    """
    rules = {r.raw_name: r.rule for r in spec}
    return raw.select(
        *[convert.fill_default(rules.get(c, "text"), F.col(_q(c))).alias(c) for c in raw.columns]
    )


def derive_typed_columns(raw: DataFrame, spec: ColumnSpec, on_error: str = "fail") -> DataFrame:
    """The widened table: all raw columns unchanged, then one typed column per converted rule.

    Typed columns follow spec position order and carry the spec's output names.
    """
    check_feed_columns(raw, spec)
    return raw.select(
        *[F.col(_q(c)) for c in raw.columns],
        *[spec.typed_expr(r, on_error=on_error) for r in spec if r.converted],
    )


def project_ordered(widened: DataFrame, spec: ColumnSpec) -> DataFrame:
    """Keep exactly the spec's output columns in position order.

    Converted columns are taken by their output name; text columns are the raw
    column, named by the spec's output name (usually the same name).
    """
    return widened.select(
        *[
            F.col(_q(r.output_name)) if r.converted else F.col(_q(r.raw_name)).alias(r.output_name)
            for r in spec
        ]
    )


def type_listings(raw: DataFrame, spec: ColumnSpec, on_error: str = "fail") -> DataFrame:
    """Raw feed to the typed listings table in one projection (widen + project collapsed)."""
    check_feed_columns(raw, spec)
    return raw.select(*[spec.typed_expr(r, on_error=on_error) for r in spec])


# Names the amenity mapping table gives to the listing key, title and list.
MAPPING_RENAMES = (("id_formatted", "host_id"), ("name", "host_name"), ("amenities_formatted", "amenities"))


def project_renamed(typed: DataFrame, renames=MAPPING_RENAMES) -> DataFrame:
    """Select and rename columns, values unchanged: by default key, title and amenity list."""
    return typed.select(*[F.col(_q(src)).alias(dst) for src, dst in renames])
