"""Joins on keys that may be NULL, where NULL is a group of its own (e.g. a missing market)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL; key columns are taken from the left side."""
    cond = None
    for k in keys:
        c = F.col(f"_l.`{k}`").eqNullSafe(F.col(f"_r.`{k}`"))
        cond = c if cond is None else cond & c
    kept = [F.col(f"_r.`{c}`") for c in right.columns if c not in keys]
    return (
        left.alias("_l")
        .join(right.alias("_r"), on=cond, how=how)
        .select(*[F.col(f"_l.`{c}`") for c in left.columns], *kept)
    )
