"""Listing histories across scrapes: price periods, scrape-to-scrape diffs, lifetimes.

Windows here are partitioned by listing (at most one row per scrape after
``scrape_rows``) or run over the small table of a market's scrapes, so no
window partition grows with the number of rows of a hot market or host.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.functions.convert import trimmed_market
from roomledger.operators.joins import join_null_safe
from roomledger.operators.markets import scrape_month


def price_change_history(per_scrape: DataFrame) -> DataFrame:
    """One row per listing and run of consecutive scrapes with the same price.

    ``valid_from`` is the run's first scrape, ``valid_to`` the first scrape of the
    next run (NULL for the last), ``scrapes`` the rows in the run.
    """
    by_listing = Window.partitionBy("id_formatted").orderBy("scrape_id")
    changes = per_scrape.select("id_formatted", "scrape_id", "price_formatted").withColumn(
        "_new",
        F.when(
            F.lag("price_formatted").over(by_listing).eqNullSafe(F.col("price_formatted")), F.lit(0)
        ).otherwise(F.lit(1)),
    )
    periods = changes.withColumn(
        "_period", F.sum("_new").over(by_listing.rowsBetween(Window.unboundedPreceding, 0))
    )
    runs = periods.groupBy("id_formatted", "_period").agg(
        F.first("price_formatted").alias("price"),
        F.min("scrape_id").alias("valid_from"),
        F.count(F.lit(1)).alias("scrapes"),
    )
    next_run = Window.partitionBy("id_formatted").orderBy("valid_from")
    return runs.select(
        "id_formatted",
        "price",
        "valid_from",
        F.lead("valid_from").over(next_run).alias("valid_to"),
        "scrapes",
    )


def consecutive_scrapes(rows: DataFrame) -> DataFrame:
    """Each market's scrapes paired with the market's previous scrape (first scrapes have none).

    The input's distinct (market, scrape) pairs form a small table, so the window
    over a market's scrapes never holds rows of the feed itself.
    """
    scrapes = rows.select("market", "scrape_id").distinct()
    return scrapes.withColumn(
        "previous", F.lag("scrape_id").over(Window.partitionBy("market").orderBy("scrape_id"))
    ).where(F.col("previous").isNotNull())


def scrape_changes(rows: DataFrame, key: str, value: str | None = None) -> DataFrame:
    """Per market and scrape with a previous scrape: keys added, removed and (optionally) changed.

    ``rows`` holds at most one row per market, scrape and ``key``. Instead of
    joining every scrape with its predecessor, each key's own scrapes are
    ordered in a window partitioned by (market, key): the key was added at a
    scrape when its previous sighting is not the market's previous scrape, and
    removed at the market's next scrape when its next sighting is not that
    scrape. A window group holds one row per scrape of one key, so its size is
    bounded by the scrape calendar, not by the size of a market.
    """
    pairs = consecutive_scrapes(rows)
    nexts = pairs.select("market", F.col("previous").alias("scrape_id"), F.col("scrape_id").alias("_next"))
    own = Window.partitionBy("market", key).orderBy("scrape_id")
    cols = [F.lag("scrape_id").over(own).alias("_seen_before"), F.lead("scrape_id").over(own).alias("_seen_after")]
    if value is not None:
        cols.append(F.lag(value).over(own).alias("_value_before"))
    sighted = rows.select("market", "scrape_id", key, *([value] if value else []), *cols)
    with_prev = join_null_safe(sighted, pairs, ["market", "scrape_id"], how="left")
    placed = join_null_safe(with_prev, nexts, ["market", "scrape_id"], how="left")

    present = F.col("previous").isNotNull()
    added = present & (F.col("_seen_before").isNull() | (F.col("_seen_before") != F.col("previous")))
    marks = [
        F.col("scrape_id"),
        F.when(present, F.lit(1)).otherwise(F.lit(0)).alias("_present"),
        F.when(added, F.lit(1)).otherwise(F.lit(0)).alias("_added"),
        F.lit(0).alias("_removed"),
    ]
    if value is not None:
        changed = present & (F.col("_seen_before") == F.col("previous")) & (
            F.col("_value_before") != F.col(value)
        )
        marks.append(F.when(changed, F.lit(1)).otherwise(F.lit(0)).alias("_changed"))
    at_scrape = placed.select("market", *marks)
    gone = F.col("_next").isNotNull() & (F.col("_seen_after").isNull() | (F.col("_seen_after") != F.col("_next")))
    at_next = placed.where(gone).select(
        "market",
        F.col("_next").alias("scrape_id"),
        F.lit(0).alias("_present"),
        F.lit(0).alias("_added"),
        F.lit(1).alias("_removed"),
        *([F.lit(0).alias("_changed")] if value is not None else []),
    )
    sums = [F.sum("_present").alias("present"), F.sum("_added").alias("added"), F.sum("_removed").alias("removed")]
    if value is not None:
        sums.append(F.sum("_changed").alias("changed"))
    counted = at_scrape.unionByName(at_next).groupBy("market", "scrape_id").agg(*sums)
    # Every consecutive pair gets a row, also when nothing changed between the scrapes.
    names = ["present", "added", "removed"] + (["changed"] if value is not None else [])
    return join_null_safe(pairs, counted, ["market", "scrape_id"], how="left").select(
        "market", "scrape_id", "previous",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in names],
    )


def host_churn_by_market(per_scrape: DataFrame) -> DataFrame:
    """Per market and scrape: hosts present, hosts new since the previous scrape and hosts gone."""
    hosts = per_scrape.select(
        trimmed_market(F.col("market")).alias("market"), "scrape_id", "host_id_formatted"
    ).distinct()
    changes = scrape_changes(hosts, "host_id_formatted")
    return changes.select(
        "market", "scrape_id", "previous",
        F.col("present").alias("hosts"), F.col("added").alias("new_hosts"), F.col("removed").alias("gone_hosts"),
    )


def listing_scrape_diff(per_scrape: DataFrame) -> DataFrame:
    """Per market and scrape, listings added, removed and repriced since the market's previous scrape."""
    rows = per_scrape.select(
        trimmed_market(F.col("market")).alias("market"), "scrape_id", "id_formatted", "price_formatted"
    )
    changes = scrape_changes(rows, "id_formatted", "price_formatted")
    return changes.select(
        "market", "scrape_id", "previous", "added", "removed", F.col("changed").alias("repriced")
    )


def listing_lifetime(typed: DataFrame) -> DataFrame:
    """First and last scrape, distinct scrapes and rows per listing."""
    return typed.groupBy("id_formatted").agg(
        F.min("scrape_id").alias("first_scrape"),
        F.max("scrape_id").alias("last_scrape"),
        F.count_distinct("scrape_id").alias("scrapes"),
        F.count(F.lit(1)).alias("rows"),
    )


def calendar_occupancy_estimate(per_scrape: DataFrame) -> DataFrame:
    """Per market and month: pairs of consecutive scrapes of a listing, and the nights booked between them.

    Booked nights are the fall of the 30-day availability, or 0 where it rose. A pair
    belongs to the market and month of its later scrape.
    """
    earlier = F.lag("availability_30_formatted").over(Window.partitionBy("id_formatted").orderBy("scrape_id"))
    return (
        per_scrape.select(
            trimmed_market(F.col("market")).alias("market"),
            scrape_month(F.col("scrape_id")).alias("month"),
            (earlier - F.col("availability_30_formatted")).alias("fall"),
        )
        .where("fall is not null")
        .groupBy("market", "month")
        .agg(F.count("*").alias("pairs"), F.sum(F.greatest("fall", F.lit(0))).alias("booked_nights"))
    )


def market_price_index(per_scrape: DataFrame) -> DataFrame:
    """Per market and scrape, the mean price change of the same listings since the previous scrape, chained to an index.

    ``change`` is the geometric mean of the price ratios of listings priced above 0 in both
    scrapes, NULL if there are none. The index starts at 100 and stays where ``change`` is NULL.
    """
    rows = per_scrape.select(
        trimmed_market(F.col("market")).alias("market"), "scrape_id", "id_formatted", "price_formatted"
    )
    in_order = Window.partitionBy("market").orderBy("scrape_id")
    scrapes = rows.select("market", "scrape_id").distinct().withColumn("previous", F.lag("scrape_id").over(in_order))
    own = Window.partitionBy("market", "id_formatted").orderBy("scrape_id")
    ratios = (
        rows.withColumns({"previous": F.lag("scrape_id").over(own), "before": F.lag("price_formatted").over(own)})
        .where("price_formatted > 0 and before > 0")
        .groupBy("market", "scrape_id", "previous")
        .agg(F.count("*").alias("matched"), F.avg(F.ln(F.col("price_formatted") / F.col("before"))).alias("growth"))
    )
    return join_null_safe(scrapes, ratios, ["market", "scrape_id", "previous"], how="left").select(
        "market",
        "scrape_id",
        F.coalesce("matched", F.lit(0)).cast("long").alias("matched"),
        F.exp("growth").alias("change"),
        (100 * F.exp(F.coalesce(F.sum("growth").over(in_order), F.lit(0.0)))).alias("price_index"),
    )


def listing_survival(lives: DataFrame) -> DataFrame:
    """Per market and age in months at which listings were delisted: those at risk, those delisted and the share that survives.

    ``lives`` holds one row per listing with its current ``market`` and its ``first_scrape`` and latest
    ``scrape_id``. A listing counts as delisted if its market had a later scrape month without it; the others
    are still online and leave the estimate at their present age without counting as lost (product-limit estimator).
    """
    months = lambda c: F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 5, 2).cast("int")
    ages = lives.select(trimmed_market(F.col("market")).alias("market"), months("scrape_id").alias("last"), (months("scrape_id") - months("first_scrape")).alias("age_months"))
    # Counted per month and age first, so that no task holds a market's listings.
    counts = ages.groupBy("market", "last", "age_months").agg(F.count("*").alias("n"))
    gone = F.col("last") < F.max("last").over(Window.partitionBy("market"))
    by_age = counts.withColumn("gone", F.when(gone, F.col("n")).otherwise(0)).groupBy("market", "age_months").agg(F.sum("n").alias("n"), F.sum("gone").alias("delisted"))
    older = Window.partitionBy("market").orderBy(F.desc("age_months"))
    rows = by_age.withColumn("at_risk", F.sum("n").over(older)).where("delisted > 0")
    survival = F.product(1 - F.col("delisted") / F.col("at_risk")).over(Window.partitionBy("market").orderBy("age_months"))
    return rows.select("market", "age_months", "at_risk", "delisted", survival.alias("survival"))


def price_at_review(per_scrape: DataFrame) -> DataFrame:
    """Per listing and review date, the price of the latest scrape on or before that day, and that scrape.

    Scrapes without a price are passed over; without an earlier price both are NULL. Prices and reviews of a listing are put
    in one order, where each review takes the last price before it, so nothing is joined by range.
    """
    reviews = per_scrape.where("last_review_date is not null").select("id_formatted", "last_review_date").distinct()
    # Scrape ids begin with the day; a tilde sorts a review after all scrapes of its day.
    prices = per_scrape.where("price_formatted > 0").select(
        "id_formatted", F.col("scrape_id").alias("moment"), F.lit(None).cast("date").alias("review_date"), F.struct(F.col("price_formatted").alias("price"), F.col("scrape_id").alias("priced_in")).alias("offer")
    )
    asked = reviews.select("id_formatted", F.concat(F.date_format("last_review_date", "yyyyMMdd"), F.lit("~")), "last_review_date", F.lit(None).cast("struct<price:double,priced_in:string>"))
    valid = F.last("offer", ignorenulls=True).over(Window.partitionBy("id_formatted").orderBy("moment"))
    return prices.union(asked).withColumn("valid", valid).where("review_date is not null").select("id_formatted", "review_date", "valid.price", "valid.priced_in")
