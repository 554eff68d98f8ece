"""Market, host and neighbourhood summaries of the current listings.

Each report takes the current-state rows (one per listing) or the per-scrape
rows and is one grouped aggregation: partial aggregation runs map-side, so a
market with a third of the rows or the large operator host is combined before
the shuffle. Top-k reports use ``row_number() <= k``, which Spark plans as a
partial group limit before the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomledger.functions.convert import strip_control, trimmed_market
from roomledger.operators.joins import join_null_safe


def _market(df: DataFrame) -> DataFrame:
    return df.withColumn("market", trimmed_market(F.col("market")))


def _priced(c: str = "price_formatted"):
    return F.when(F.col(c) > 0, F.col(c))


def availability_by_room_type(current: DataFrame) -> DataFrame:
    """Listings and mean 30/90/365-day availability per market and room type."""
    return (
        _market(current)
        .groupBy("market", "room_type")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.avg("availability_30_formatted").alias("avg_availability_30"),
            F.avg("availability_90_formatted").alias("avg_availability_90"),
            F.avg("availability_365_formatted").alias("avg_availability_365"),
        )
    )


def review_scores_by_market(current: DataFrame) -> DataFrame:
    """Reviewed listings, review volume and mean positive scores per market."""

    def positive_mean(c: str):
        return F.avg(F.when(F.col(c) > 0, F.col(c)))

    return (
        _market(current)
        .where(F.col("number_of_reviews_formatted") > 0)
        .groupBy("market")
        .agg(
            F.count(F.lit(1)).alias("reviewed"),
            F.sum(F.col("number_of_reviews_formatted").cast("long")).alias("reviews"),
            positive_mean("review_scores_rating_formatted").alias("avg_rating"),
            positive_mean("review_scores_cleanliness_formatted").alias("avg_cleanliness"),
            positive_mean("review_scores_location_formatted").alias("avg_location"),
        )
    )


def scrape_month(scrape_id):
    """``yyyy-MM`` from the first six digits of a scrape id."""
    return F.concat(F.substring(scrape_id, 1, 4), F.lit("-"), F.substring(scrape_id, 5, 2))


def monthly_market_supply(per_scrape: DataFrame) -> DataFrame:
    """Distinct listings and hosts and mean positive price per market and scrape month."""
    return (
        _market(per_scrape)
        .withColumn("month", scrape_month(F.col("scrape_id")))
        .groupBy("market", "month")
        .agg(
            F.count_distinct("id_formatted").alias("listings"),
            F.count_distinct("host_id_formatted").alias("hosts"),
            F.avg(_priced()).alias("avg_price"),
        )
    )


def review_activity_by_month(current: DataFrame) -> DataFrame:
    """Current listings per market and month of their first review."""
    return (
        _market(current)
        .where(F.col("first_review_date").isNotNull())
        .groupBy("market", F.date_format("first_review_date", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("listings"))
    )


def host_portfolio(current: DataFrame) -> DataFrame:
    """Per host: listings, distinct markets, capacity, mean positive price, zero-price listings."""
    return (
        _market(current)
        .groupBy("host_id_formatted")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_distinct("market").alias("markets"),
            F.sum(F.col("accommodates_formatted").cast("long")).alias("capacity"),
            F.avg(_priced()).alias("avg_price"),
            F.count(F.when(F.col("price_formatted") == 0, F.lit(1))).alias("zero_price_listings"),
        )
    )


def host_listing_count_check(typed: DataFrame) -> DataFrame:
    """Scrape and host groups whose reported listing count differs from the listings present."""
    return (
        typed.groupBy("scrape_id", "host_id_formatted")
        .agg(
            F.max("calculated_host_listings_count_formatted").alias("reported"),
            F.count_distinct("id_formatted").alias("actual"),
        )
        .where(F.col("reported").cast("long") != F.col("actual"))
    )


def is_superhost(c):
    return F.coalesce(F.lower(strip_control(c)) == F.lit("t"), F.lit(False))


def superhost_share_by_market(current: DataFrame) -> DataFrame:
    """Distinct hosts, superhosts among them and their share, per market."""
    return (
        _market(current)
        .groupBy("market")
        .agg(
            F.count_distinct("host_id_formatted").alias("hosts"),
            F.count_distinct(
                F.when(is_superhost(F.col("host_is_superhost")), F.col("host_id_formatted"))
            ).alias("superhosts"),
        )
        .withColumn("share", F.col("superhosts") / F.col("hosts"))
    )


def _license_gap() -> Column:
    return F.col("requires_license_b") & (F.col("license").isNull() | (strip_control(F.col("license")) == ""))


def license_gap_listings(current: DataFrame) -> DataFrame:
    """Every listing that requires a licence but shows none, with its market and host."""
    return _market(current).where(_license_gap()).select("id_formatted", "market", "host_id_formatted")


def license_gaps_by_market(current: DataFrame) -> DataFrame:
    """Listings requiring a licence but showing none, per market, with their ids.

    ``missing_ids`` holds every such id of the market in one array, as the report
    asks; its size is the number of unlicensed listings of that market.
    """
    gap = _license_gap()
    return (
        _market(current)
        .groupBy("market")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count(F.when(F.col("requires_license_b"), F.lit(1))).alias("requiring"),
            F.count(F.when(gap, F.lit(1))).alias("missing"),
            F.array_sort(F.collect_list(F.when(gap, F.col("id_formatted")))).alias("missing_ids"),
        )
    )


def top_rated_listings_per_market(current: DataFrame, k: int = 10) -> DataFrame:
    """The k best-rated reviewed listings per market (rating, then reviews, then lower id)."""
    w = Window.partitionBy("market").orderBy(
        F.col("review_scores_rating_formatted").desc(),
        F.col("number_of_reviews_formatted").desc(),
        F.col("id_formatted").asc(),
    )
    return (
        _market(current)
        .where(F.col("number_of_reviews_formatted") > 0)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "market",
            F.col("rank").cast("int").alias("rank"),
            "id_formatted",
            "name",
            F.col("review_scores_rating_formatted").alias("rating"),
            F.col("number_of_reviews_formatted").alias("reviews"),
        )
    )


def price_by_neighbourhood(current: DataFrame) -> DataFrame:
    """Listings and positive-price figures per market, neighbourhood and room type."""
    p = _priced()
    return (
        _market(current)
        .groupBy("market", "neighbourhood_cleansed", "room_type")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count(p).alias("priced"),
            F.avg(p).alias("avg_price"),
            F.min(p).alias("min_price"),
            F.max(p).alias("max_price"),
        )
    )


def availability_trend_by_month(per_scrape: DataFrame) -> DataFrame:
    """Mean 30/60/90/365-day availability of the listings scraped in each market and month."""
    return (
        _market(per_scrape)
        .withColumn("month", scrape_month(F.col("scrape_id")))
        .groupBy("market", "month")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.avg("availability_30_formatted").alias("avg_availability_30"),
            F.avg("availability_60_formatted").alias("avg_availability_60"),
            F.avg("availability_90_formatted").alias("avg_availability_90"),
            F.avg("availability_365_formatted").alias("avg_availability_365"),
        )
    )


def host_response_by_market(current: DataFrame) -> DataFrame:
    """Per market: current listings, mean positive host response rate, and the share answering within an hour."""
    within_hour = F.lower(strip_control(F.col("host_response_time"))) == F.lit("within an hour")
    rate = F.col("host_response_rate_formatted")
    return (
        _market(current)
        .groupBy("market")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.avg(F.when(rate > 0, rate)).alias("avg_response_rate"),
            (F.count(F.when(within_hour, F.lit(1))) / F.count(F.lit(1))).alias("within_hour_share"),
        )
    )


# Minimum stay, in nights, from which a listing counts as a long-stay rental.
LONG_STAY_NIGHTS = 30


def long_stay_share_by_market(current: DataFrame, nights: int = LONG_STAY_NIGHTS) -> DataFrame:
    """Per market and room type: listings and the share whose minimum stay is at least ``nights``."""
    long_stay = F.col("minimum_nights_formatted") >= nights
    return (
        _market(current)
        .groupBy("market", "room_type")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count(F.when(long_stay, F.lit(1))).alias("long_stay"),
        )
        .withColumn("long_stay_share", F.col("long_stay") / F.col("listings"))
    )


# Days after which a listing's latest review counts as stale, relative to its scrape date.
STALE_REVIEW_DAYS = 365


def review_recency_by_market(current: DataFrame, days: int = STALE_REVIEW_DAYS) -> DataFrame:
    """Per market: current listings, those with a last review, and how many of those are stale.

    A review is stale when it is more than ``days`` days older than the listing's scrape date.
    """
    reviewed = F.col("last_review_date").isNotNull()
    stale = reviewed & (F.datediff(F.to_date(F.substring("scrape_id", 1, 8), "yyyyMMdd"), F.col("last_review_date")) > days)
    return (
        _market(current)
        .groupBy("market")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count(F.when(reviewed, F.lit(1))).alias("reviewed"),
            F.count(F.when(stale, F.lit(1))).alias("stale_reviews"),
        )
        .withColumn("stale_share", F.col("stale_reviews") / F.col("reviewed"))
    )


def neighbourhood_supply_change(per_scrape: DataFrame) -> DataFrame:
    """Per market and neighbourhood: listings in the market's latest scrape month and a year before.

    ``month`` is the market's latest scrape month, ``listings`` the distinct
    listings scraped in it, ``year_before`` those scraped twelve months earlier
    and ``change`` the difference. Neighbourhoods seen in only one of the two
    months count 0 in the other. Both are NULL where the market was not scraped a year before.
    """
    rows = _market(per_scrape).select(
        "market", "neighbourhood_cleansed", "id_formatted", scrape_month(F.col("scrape_id")).alias("month")
    )
    # One row per market: its latest month and the month a year before it.
    latest = rows.groupBy("market").agg(F.max("month").alias("_latest")).withColumn(
        "_year_before",
        F.date_format(F.add_months(F.to_date(F.concat(F.col("_latest"), F.lit("-01"))), -12), "yyyy-MM"),
    )
    scraped = rows.select("market", F.col("month").alias("_year_before"), F.lit(True).alias("_compared")).distinct()
    latest = latest.join(scraped, latest["market"].eqNullSafe(scraped["market"]) & (latest["_year_before"] == scraped["_year_before"]), "left").select(
        latest["market"], "_latest", latest["_year_before"], "_compared"
    )
    placed = join_null_safe(rows, latest, ["market"]).where(
        (F.col("month") == F.col("_latest")) | (F.col("month") == F.col("_year_before"))
    )
    return placed.groupBy("market", "neighbourhood_cleansed").agg(
        F.first("_latest").alias("month"),
        F.count_distinct(F.when(F.col("month") == F.col("_latest"), F.col("id_formatted"))).alias("listings"),
        F.when(
            F.first("_compared"), F.count_distinct(F.when(F.col("month") == F.col("_year_before"), F.col("id_formatted")))
        ).alias("year_before"),
    ).withColumn("change", F.col("listings") - F.col("year_before"))


def best_offers_by_market(current: DataFrame) -> DataFrame:
    """The priced and rated listings that no other of their market beats on price, rating and capacity together.

    Listings equal in all three stay side by side. Only the lowest price of each rating and capacity can be
    unbeaten, so listings are first reduced to these few offers, in every task. An offer is beaten if one of a better rating
    and no less room, or of the same rating and more room, costs no more.
    """
    listings = _market(current).where("price_formatted > 0 and review_scores_rating_formatted > 0").select(
        "market", "id_formatted", F.col("price_formatted").alias("price"), F.col("review_scores_rating_formatted").alias("rating"), F.col("accommodates_formatted").alias("accommodates")
    )
    offers = listings.groupBy("market", "rating", "accommodates").agg(F.min("price").alias("price"))
    sizes = offers.groupBy("market").agg(F.collect_set("accommodates").alias("sizes"))
    above = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    roomier = F.min("price").over(above("market", "rating").orderBy(F.desc("accommodates")))
    # Each offer also stands for all smaller capacities, to compare it with offers of lower ratings.
    standing = join_null_safe(offers, sizes, ["market"]).withColumn("for", F.explode(F.filter("sizes", lambda size: size <= F.col("accommodates"))))
    lowest = standing.groupBy("market", "rating", F.col("for").alias("accommodates")).agg(F.min("price").alias("price"))
    better = lowest.select("market", "rating", "accommodates", F.min("price").over(above("market", "accommodates").orderBy(F.desc("rating"))).alias("better_rated"))
    rivals = join_null_safe(offers.withColumn("roomier", roomier), better, ["market", "rating", "accommodates"])
    unbeaten = rivals.where("price < coalesce(least(roomier, better_rated), double('infinity'))").drop("roomier", "better_rated")
    return join_null_safe(listings, unbeaten, ["market", "rating", "accommodates", "price"]).select("market", "id_formatted", "price", "rating", "accommodates")
