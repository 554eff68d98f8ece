"""Pick one row per listing (current state) or per listing and scrape.

Both are aggregations of ``max(struct(...))``: the struct's leading fields are
the tie-break rule, so the maximum is the winning row. Spark plans them as a
partial aggregation before the shuffle and a final one after it (sort-based,
as struct buffers are not fixed-width). Unlike a window, the aggregation
combines map-side, so a listing holding a large share of the rows never lands
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = "id_formatted"
SCRAPE = "scrape_id"
# Winner among rows of the same listing and scrape: greatest price, then greatest 30-day availability.
SAME_SCRAPE_ORDER = ("price_formatted", "availability_30_formatted")


def _pick(typed: DataFrame, keys: list[str], order: list[str], columns: list[str] | None, also: tuple[Column, ...] = ()) -> DataFrame:
    cols = list(columns) if columns is not None else [c for c in typed.columns]
    for needed in keys + order:
        if needed not in cols:
            cols.append(needed)
    rest = [c for c in cols if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    won = typed.groupBy(*keys).agg(F.max(packed).alias("_row"), *also)
    out_cols = [c for c in (columns if columns is not None else typed.columns)]
    return won.select(*[F.col(c) if c in keys else F.col("_row")[c].alias(c) for c in out_cols], *won.columns[len(keys) + 1 :])


def latest_listing_state(typed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per listing: the row of its latest scrape (scrape ids compare as text).

    Rows of the same listing and scrape are ranked by greatest price, then greatest
    30-day availability; exact repeats and arrival order do not matter.
    ``columns`` limits the carried columns (default: all typed columns).
    """
    return _pick(typed, [KEY], [SCRAPE, *SAME_SCRAPE_ORDER], columns)


def scrape_rows(typed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per listing and scrape, chosen by the same rule as the current state."""
    return _pick(typed, [KEY, SCRAPE], list(SAME_SCRAPE_ORDER), columns)


def listing_lives(typed: DataFrame, columns: list[str]) -> DataFrame:
    """The current row of every listing, and the first scrape that saw it as ``first_scrape``."""
    return _pick(typed, [KEY], [SCRAPE, *SAME_SCRAPE_ORDER], columns, (F.min(SCRAPE).alias("first_scrape"),))
