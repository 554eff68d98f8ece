"""Runnable jobs: each takes a session and the folder holding the feed tables.

The folder holds ``listing_rows.parquet`` (raw feed rows, all text),
``partner_rows.parquet`` (a second feed of the same columns), ``feed_files.parquet``
(received CSV exports) and ``column_rules.parquet`` (the
column spec). Every job reads those tables, builds its plan from the
operators of this package and returns a DataFrame; jobs that publish tables
write them into the session catalog under the shared folder of
``spark.checkpoint.dir`` and return the table as read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger import workspace
from roomledger.operators import amenities, comparables, current, estimates, history, host_groups, lists, markets, models, quality, relisting, typed
from roomledger.plans import feed_load as feed_plan
from roomledger.plans import listing_state, listing_summaries, public_release, star_schema
from roomledger.plans import listings_load as load_plan
from roomledger.sources import csv_exports, tables
from roomledger.spec import ColumnSpec, load_spec
from roomledger.streaming import feed_arrivals, listing_streams

DATABASE = "rentals"

# Typed columns most reports show, in the order they show them.
LISTING_COLUMNS = [
    "id_formatted", "scrape_id", "market", "description", "bedrooms_formatted",
    "availability_30_formatted", "price_formatted", "latitude_formatted", "last_scraped_date",
    "instant_bookable_b", "amenities_formatted", "host_verifications_formatted",
]


def raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw feed rows: 96 text columns as received."""
    return tables.read_feed_table(spark, tables_dir, "listing_rows")


def column_spec(spark: SparkSession, tables_dir: str) -> ColumnSpec:
    """The column spec of the load, read from the column rules table."""
    return load_spec(tables.read_feed_table(spark, tables_dir, "column_rules"))


def typed_partner_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the partner feed typed by the column spec (96 columns, repeats kept)."""
    return typed.type_listings(tables.read_feed_table(spark, tables_dir, "partner_rows"), column_spec(spark, tables_dir))


def typed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw feed row typed by the column spec (96 columns, repeats kept)."""
    return typed.type_listings(raw_rows(spark, tables_dir), column_spec(spark, tables_dir))


def current_rows(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """The current typed row of every listing, carrying ``columns``."""
    return current.latest_listing_state(typed_rows(spark, tables_dir), columns)


def per_scrape_rows(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """One typed row per listing and scrape, carrying ``columns``."""
    return current.scrape_rows(typed_rows(spark, tables_dir), columns)


def _with_id(spark: SparkSession, tables_dir: str, rules: tuple[str, ...]) -> DataFrame:
    """Raw id text, then every column of the given rules converted, in spec order."""
    raw = raw_rows(spark, tables_dir)
    spec = column_spec(spark, tables_dir)
    return raw.select(F.col("id"), *[spec.typed_expr(r) for r in spec.by_rule(*rules)])


# ---- column normalisers -------------------------------------------------------------------


def normalize_decimal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money and fraction columns as doubles, beside the raw id."""
    return _with_id(spark, tables_dir, ("decimal",))


def normalize_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id, count, percentage and score columns as 32-bit ints, beside the raw id."""
    return _with_id(spark, tables_dir, ("int",))


def normalize_coord(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latitude and longitude as doubles (unreadable -> NULL), beside the raw id."""
    return _with_id(spark, tables_dir, ("coord",))


def normalize_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month/day/year columns as dates (unreadable or impossible -> NULL), beside the raw id."""
    return _with_id(spark, tables_dir, ("date",))


def normalize_brace_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brace lists (amenities, jurisdictions) as plain comma-joined text, beside the raw id."""
    return _with_id(spark, tables_dir, ("brace",))


def normalize_bracket_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bracket lists (host verifications) as plain comma-joined text, beside the raw id."""
    return _with_id(spark, tables_dir, ("bracket",))


def normalize_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """t/f flags as booleans, beside the raw id."""
    return _with_id(spark, tables_dir, ("flag",))


# ---- spec-driven projections ----------------------------------------------------------------


def fill_null_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with NULL numbers and lists replaced by their rule's default text."""
    filled = typed.fill_null_defaults(raw_rows(spark, tables_dir), column_spec(spark, tables_dir))
    return filled.select(
        "id", "scrape_id", "bedrooms", "host_response_rate", "availability_30", "price",
        "cleaning_fee", "amenities", "host_verifications", "latitude", "description",
    )


def derive_typed_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The widened table (96 raw + 53 typed columns), showing a raw/typed pair per rule."""
    widened = typed.derive_typed_columns(raw_rows(spark, tables_dir), column_spec(spark, tables_dir))
    return widened.select(
        "id", "id_formatted", "price", "price_formatted", "latitude", "latitude_formatted",
        "last_scraped", "last_scraped_date", "instant_bookable", "instant_bookable_b",
        "amenities", "amenities_formatted", "description",
    )


def project_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The widened table projected onto the 96 output columns in spec order."""
    spec = column_spec(spark, tables_dir)
    widened = typed.derive_typed_columns(raw_rows(spark, tables_dir), spec)
    return typed.project_ordered(widened, spec).select(*LISTING_COLUMNS)


def project_renamed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing key, title and amenity list renamed for the mapping table."""
    return typed.project_renamed(typed_rows(spark, tables_dir))


def explode_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jurisdiction names exploded to one row per listing row and token."""
    return lists.explode_list(
        typed_rows(spark, tables_dir), "jurisdiction_names_formatted", ["id_formatted", "scrape_id"], "token"
    )


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first hundred raw rows by id, scrape and price."""
    return quality.preview_rows(raw_rows(spark, tables_dir), 100)


# ---- the load and its tables ----------------------------------------------------------------


def listings_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load of the feed into the listings and amenity mapping tables; returns the listings."""
    loaded = load_plan.load_listings(raw_rows(spark, tables_dir), column_spec(spark, tables_dir), DATABASE)
    return loaded.listings.select(*LISTING_COLUMNS)


def amenity_mapping_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load; returns the amenity mapping table as published."""
    loaded = load_plan.load_listings(
        raw_rows(spark, tables_dir), column_spec(spark, tables_dir), DATABASE,
        listings_table="listings_for_mapping", mapping_table="amenity_mapping",
    )
    return loaded.mapping


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load; returns its audit row."""
    raw = raw_rows(spark, tables_dir)
    loaded = load_plan.load_listings(
        raw, column_spec(spark, tables_dir), DATABASE,
        listings_table="listings_audited", mapping_table="amenity_mapping_audited",
    )
    return load_plan.load_audit(raw, loaded.listings, loaded.mapping)


def calendar_occupancy_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booked nights per market and month, estimated from falling availability between scrapes."""
    return history.calendar_occupancy_estimate(per_scrape_rows(spark, tables_dir, [
        "id_formatted", "scrape_id", "market", "price_formatted", "availability_30_formatted",
    ]))


def market_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price index per market and scrape, from listings seen in both that scrape and the one before."""
    return history.market_price_index(per_scrape_rows(spark, tables_dir, [
        "id_formatted", "scrape_id", "market", "price_formatted", "availability_30_formatted",
    ]))


def table_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the typed listings under a catalog name, replacing any table of that name."""
    published = tables.publish_table(typed_rows(spark, tables_dir), DATABASE, "listings_published")
    return published.select(*LISTING_COLUMNS)


def table_sql_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the typed listings, then read them back through SQL by qualified name."""
    tables.publish_table(typed_rows(spark, tables_dir), DATABASE, "listings_sql")
    return tables.read_table_sql(spark, DATABASE, "listings_sql").select(*LISTING_COLUMNS)


def listing_snapshot_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive typed rows into a fresh table partitioned by scrape, then reload the earliest scrape.

    The reload replaces only that scrape's partition, so the table ends up with
    every input row exactly once.
    """
    rows = typed_rows(spark, tables_dir)
    table = f"listing_history_{uuid.uuid4().hex[:8]}"
    tables.overwrite_partitions(rows, DATABASE, table, "scrape_id")
    first = rows.agg(F.min("scrape_id")).first()[0]
    if first is not None:
        tables.overwrite_partitions(rows.where(F.col("scrape_id") == first), DATABASE, table, "scrape_id")
    return spark.table(tables.qualified(DATABASE, table)).select(*LISTING_COLUMNS)


def listings_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load this source's facts, hosts and places tables, keeping given place keys; returns them joined."""
    prefix = f"listing_{workspace.stable_name(tables_dir)}"
    rows = per_scrape_rows(spark, tables_dir, [
        "id_formatted", "scrape_id", "host_id_formatted", "host_name", *star_schema.PLACE, "price_formatted", "availability_30_formatted",
    ])
    star_schema.load_star_schema(rows, DATABASE, prefix)
    return star_schema.read_star_schema(spark, DATABASE, prefix)


def rolling_distinct_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listings per market over the trailing twelve months, from this source's stored monthly summaries."""
    table = f"listing_summaries_{workspace.stable_name(tables_dir)}"
    return listing_summaries.rolling_distinct_listings(
        listing_summaries.update_listing_summaries(typed_rows(spark, tables_dir), DATABASE, table)
    )


def public_listings_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the current listings for open use, placed only as exactly as several hosts share; returns the release."""
    return public_release.release_listings(current_rows(spark, tables_dir, [
        "id_formatted", "host_id_formatted", "latitude_formatted", "longitude_formatted", "room_type", "accommodates_formatted", "price_formatted",
    ]), DATABASE)


def latest_listing_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert every listing's most recent typed row into this source's listing state table; returns it."""
    state = listing_state.merge_listing_state(
        typed_rows(spark, tables_dir), DATABASE, f"listing_state_{workspace.stable_name(tables_dir)}",
        workspace.new_run_dir(spark, "listing-state"), location=workspace.stable_dir(spark, "listing-state", tables_dir),
    )
    return state.select(*LISTING_COLUMNS)


# ---- quality reports ------------------------------------------------------------------------


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs, blanks, distinct values and longest value of every raw feed column."""
    return quality.column_null_profile(
        raw_rows(spark, tables_dir), tables.read_feed_table(spark, tables_dir, "column_rules")
    )


def column_rule_proposal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A conversion rule for every raw feed column, proposed from its values, beside the one it has."""
    return quality.column_rule_proposal(
        raw_rows(spark, tables_dir), tables.read_feed_table(spark, tables_dir, "column_rules")
    )


def feed_format_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed columns whose way of writing changed from one scrape month to the next."""
    return quality.feed_format_drift(raw_rows(spark, tables_dir), column_spec(spark, tables_dir))


def date_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-blank raw date texts that convert to NULL, per date column, with occurrences."""
    return quality.date_parse_failures(raw_rows(spark, tables_dir), column_spec(spark, tables_dir))


def coordinate_range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows whose coordinates are missing, unreadable or outside the valid range."""
    raw = raw_rows(spark, tables_dir)
    spec = column_spec(spark, tables_dir)
    rows = raw.select(
        spec.typed_expr(spec.by_output("id_formatted")),
        "scrape_id", "latitude", "longitude",
        spec.typed_expr(spec.by_output("latitude_formatted")),
        spec.typed_expr(spec.by_output("longitude_formatted")),
    )
    return quality.coordinate_range_check(rows)


def duplicate_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that arrive more than once with every column identical, with their copies."""
    return quality.duplicate_rows_report(raw_rows(spark, tables_dir))


def listings_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw feed without exact repeated rows (all 96 columns kept; a subset shown)."""
    return quality.listings_dedup(raw_rows(spark, tables_dir)).select(
        "id", "scrape_id", "host_id", "last_scraped", "price", "availability_30", "amenities", "description"
    )


def conflicting_scrape_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing and scrape groups holding several different raw rows, with the differing columns."""
    return quality.conflicting_scrape_rows(raw_rows(spark, tables_dir), column_spec(spark, tables_dir))


def host_listing_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scrape and host groups whose reported listing count differs from the listings present."""
    return markets.host_listing_count_check(typed_rows(spark, tables_dir))


# ---- history --------------------------------------------------------------------------------


def listing_lifetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last scrape, distinct scrapes and rows of every listing."""
    return history.listing_lifetime(typed_rows(spark, tables_dir))


def listing_survival_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of listings per market that stay online to each age in months."""
    return history.listing_survival(current.listing_lives(typed_rows(spark, tables_dir), ["id_formatted", "scrape_id", "market"]))


def price_at_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price that was valid on each known review date of a listing."""
    return history.price_at_review(
        per_scrape_rows(spark, tables_dir, ["id_formatted", "scrape_id", "price_formatted", "last_review_date"])
    )


def relisted_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Homes of the partner feed that left it and came back under a new listing id."""
    rows = current.scrape_rows(typed_partner_rows(spark, tables_dir), [
        "id_formatted", "scrape_id", "latitude_formatted", "longitude_formatted", "description",
    ])
    return relisting.relisted_listings(rows)


def price_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price periods per listing, published as the price history table."""
    periods = history.price_change_history(
        per_scrape_rows(spark, tables_dir, ["id_formatted", "scrape_id", "price_formatted"])
    )
    return tables.publish_table(periods, DATABASE, "price_history")


def listing_scrape_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings added, removed and repriced per market and scrape against the previous scrape."""
    return history.listing_scrape_diff(
        per_scrape_rows(spark, tables_dir, ["id_formatted", "scrape_id", "market", "price_formatted"])
    )


def monthly_market_supply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listings and hosts and mean positive price per market and scrape month."""
    return markets.monthly_market_supply(
        per_scrape_rows(
            spark, tables_dir, ["id_formatted", "scrape_id", "market", "host_id_formatted", "price_formatted"]
        )
    )


# ---- reports over the current listings -----------------------------------------------------


def availability_by_room_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current listings and mean availability per market and room type."""
    return markets.availability_by_room_type(current_rows(spark, tables_dir, [
        "id_formatted", "market", "room_type", "availability_30_formatted",
        "availability_90_formatted", "availability_365_formatted",
    ]))


def review_scores_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewed current listings, review volume and mean positive scores per market."""
    return markets.review_scores_by_market(current_rows(spark, tables_dir, [
        "id_formatted", "market", "number_of_reviews_formatted", "review_scores_rating_formatted",
        "review_scores_cleanliness_formatted", "review_scores_location_formatted",
    ]))


def review_activity_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current listings per market and month of their first review."""
    return markets.review_activity_by_month(
        current_rows(spark, tables_dir, ["id_formatted", "market", "first_review_date"])
    )


def host_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each host's current listings, markets, capacity, mean positive price and unpriced listings."""
    return markets.host_portfolio(current_rows(spark, tables_dir, [
        "id_formatted", "host_id_formatted", "market", "accommodates_formatted", "price_formatted",
    ]))


def superhost_share_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct current hosts per market and the share of superhosts among them."""
    return markets.superhost_share_by_market(
        current_rows(spark, tables_dir, ["id_formatted", "host_id_formatted", "market", "host_is_superhost"])
    )


def license_gaps_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current listings per market that require a licence but show none, with their ids."""
    return markets.license_gaps_by_market(
        current_rows(spark, tables_dir, ["id_formatted", "market", "requires_license_b", "license"])
    )


def license_gap_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current listing that requires a licence but shows none, to be followed up."""
    return markets.license_gap_listings(
        current_rows(spark, tables_dir, ["id_formatted", "market", "host_id_formatted", "requires_license_b", "license"])
    )


def best_offers_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market, the current listings that no other beats on price, rating and capacity together."""
    return markets.best_offers_by_market(current_rows(spark, tables_dir, [
        "id_formatted", "market", "price_formatted", "review_scores_rating_formatted", "accommodates_formatted",
    ]))


def price_comparables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest priced listings of the same room type and capacity for every current listing."""
    return comparables.price_comparables(current_rows(spark, tables_dir, [
        "id_formatted", "room_type", "accommodates_formatted", "price_formatted", "latitude_formatted", "longitude_formatted",
    ]))


def top_rated_listings_per_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-rated reviewed current listings of each market."""
    return markets.top_rated_listings_per_market(current_rows(spark, tables_dir, [
        "id_formatted", "market", "name", "review_scores_rating_formatted", "number_of_reviews_formatted",
    ]))


def price_by_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current listings and positive-price figures per market, neighbourhood and room type."""
    return markets.price_by_neighbourhood(current_rows(spark, tables_dir, [
        "id_formatted", "market", "neighbourhood_cleansed", "room_type", "price_formatted",
    ]))


def host_verification_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per current listing and distinct host verification method."""
    return lists.host_verification_mapping(
        current_rows(spark, tables_dir, ["id_formatted", "host_verifications_formatted"])
    )


def amenity_count_per_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty amenity tokens of every current listing (0 for none)."""
    return amenities.amenity_count_per_listing(
        current_rows(spark, tables_dir, ["id_formatted", "name", "amenities_formatted"])
    )


def amenity_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current listings offering each amenity and their share of listings with an amenity list."""
    return amenities.amenity_frequency(current_rows(spark, tables_dir, ["id_formatted", "amenities_formatted"]))


def amenity_top_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten amenities offered by most current listings in each market."""
    return amenities.amenity_top_by_market(
        current_rows(spark, tables_dir, ["id_formatted", "market", "amenities_formatted"])
    )


def amenity_frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amenity sets offered together by at least 5% of current listings with an amenity list."""
    return amenities.amenity_frequent_itemsets(
        current_rows(spark, tables_dir, ["id_formatted", "amenities_formatted"])
    )


def amenity_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules between amenities from the frequent sets, with support, confidence and lift."""
    return amenities.amenity_association_rules(
        current_rows(spark, tables_dir, ["id_formatted", "amenities_formatted"])
    )


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current listings priced above three times or below a third of their group's median."""
    return estimates.price_outliers(
        current_rows(spark, tables_dir, ["id_formatted", "market", "room_type", "price_formatted"])
    )


def approx_distinct_listings_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct listings per market and scrape month."""
    return estimates.approx_distinct_listings_by_market(typed_rows(spark, tables_dir))


def approx_price_quantiles_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile current price per market."""
    return estimates.approx_price_quantiles_by_market(
        current_rows(spark, tables_dir, ["id_formatted", "market", "price_formatted"])
    )


def sample_listings_by_market(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """A seeded uniform sample of exactly one in ten current listings (rounded up) per market."""
    return estimates.sample_listings_by_market(
        current_rows(spark, tables_dir, ["id_formatted", "market"]), 0.1, seed
    )


# ---- received CSV exports --------------------------------------------------------------------

# Raw columns the export scan shows, in this order.
SCAN_COLUMNS = [
    "id", "scrape_id", "market", "description", "host_id", "bedrooms", "host_response_rate",
    "price", "square_feet", "latitude", "amenities", "host_verifications",
]


def _landed_exports(spark: SparkSession, tables_dir: str):
    """The received exports landed as files and scanned once."""
    feed = tables.read_feed_table(spark, tables_dir, "feed_files")
    landing = csv_exports.land_feed_files(feed, workspace.new_run_dir(spark, "feed-landing"))
    names = column_spec(spark, tables_dir).raw_names
    return feed, feed_plan.scan_landed(spark, landing, names)


def csv_multiline_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every received export as raw strings, columns found by header name."""
    _, scanned = _landed_exports(spark, tables_dir)
    return csv_exports.select_by_name(scanned.records, scanned.names, SCAN_COLUMNS, keep=["file_id"])


def feed_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One check row per received export: counts, header gaps, ragged records, bad numbers, resends."""
    feed, scanned = _landed_exports(spark, tables_dir)
    return feed_plan.validate_exports(feed, scanned, column_spec(spark, tables_dir))


def feed_csv_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the accepted exports into the feed listings and mapping tables; returns the listings."""
    feed, scanned = _landed_exports(spark, tables_dir)
    loaded = feed_plan.load_exports(feed, scanned, column_spec(spark, tables_dir), DATABASE)
    return loaded.listings.select("file_id", *LISTING_COLUMNS)


def csv_folder_load(
    spark: SparkSession,
    tables_dir: str,
    exports: str,
    database: str = DATABASE,
    listings_table: str = "export_listings",
    mapping_table: str = "export_amenity_mapping",
) -> DataFrame:
    """Load a CSV export, or a folder of them, from its path into named tables; returns the listings table."""
    feed_plan.load_export_folder(
        spark, exports, column_spec(spark, tables_dir), database,
        listings_table=listings_table, mapping_table=mapping_table,
        audit_table=f"{listings_table}_audit", quarantine_table=f"{listings_table}_quarantine",
    )
    return tables.read_table_sql(spark, database, listings_table).select(*LISTING_COLUMNS)


# ---- streams --------------------------------------------------------------------------------


def _stream_source(tables_dir: str, name: str) -> str:
    """The table's files as a stream source: a pattern that matches this name only, so a single file works too."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def listings_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed rows into the listing state table of this source, upserting each batch.

    The checkpoint and table are named after the source folder, so calling the
    job again resumes from the checkpoint: only files not yet consumed are read.
    """
    key = workspace.stable_name(tables_dir)
    run = workspace.stable_dir(spark, "listing-state-stream", tables_dir)
    table = f"listing_state_stream_{key}"
    rows = listing_streams.read_rows_stream(
        spark, _stream_source(tables_dir, "listing_rows"), raw_rows(spark, tables_dir).schema
    )
    listing_streams.listings_stream_upsert(
        rows, column_spec(spark, tables_dir), DATABASE, table, f"{run}/checkpoint", f"{run}/scratch"
    )
    return spark.table(tables.qualified(DATABASE, table)).select(*LISTING_COLUMNS)


def market_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed rows into running per-market, per-scrape row and listing counts; resumable."""
    key = workspace.stable_name(tables_dir)
    run = workspace.stable_dir(spark, "market-counts-stream", tables_dir)
    table = f"market_counts_{key}"
    rows = listing_streams.read_rows_stream(
        spark, _stream_source(tables_dir, "listing_rows"), raw_rows(spark, tables_dir).schema
    )
    listing_streams.market_counts_stream(
        rows, column_spec(spark, tables_dir), DATABASE, table, f"{run}/checkpoint", f"{run}/scratch"
    )
    return spark.table(tables.qualified(DATABASE, table)).select(
        "market", "scrape_id", F.col("rows").cast("long").alias("rows"),
        F.col("listings").cast("long").alias("listings"),
    )


def delisting_alerts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed rows into alerts for listings absent from their market's next scrape; resumable."""
    run = workspace.stable_dir(spark, "delisting-alerts-stream", tables_dir)
    table = f"delisting_alerts_{workspace.stable_name(tables_dir)}"
    rows = listing_streams.read_rows_stream(
        spark, _stream_source(tables_dir, "listing_rows"), raw_rows(spark, tables_dir).schema
    )
    listing_streams.delisting_alerts_stream(
        rows, column_spec(spark, tables_dir), DATABASE, table, f"{run}/checkpoint", f"{run}/scratch"
    )
    return spark.table(tables.qualified(DATABASE, table))


def feed_arrival_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the received exports into this source's arrival tables, once per file name; resumable."""
    key = workspace.stable_name(tables_dir)
    run = workspace.stable_dir(spark, "feed-arrivals", tables_dir)
    listings = f"arrived_listings_{key}"
    arrivals = feed_arrivals.read_arrivals_stream(
        spark, _stream_source(tables_dir, "feed_files"),
        tables.read_feed_table(spark, tables_dir, "feed_files").schema,
    )
    feed_arrivals.feed_arrival_load(
        arrivals, column_spec(spark, tables_dir), DATABASE, f"{run}/checkpoint", f"{run}/scratch",
        listings_table=listings, mapping_table=f"arrived_amenity_mapping_{key}",
        registry_table=f"arrived_files_{key}",
    )
    return spark.table(tables.qualified(DATABASE, listings)).select("file_id", *LISTING_COLUMNS)


# ---- models ---------------------------------------------------------------------------------


def listing_location_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas of the current listings around local peaks of density, with centre and distance."""
    return models.listing_location_clusters(
        current_rows(spark, tables_dir, ["id_formatted", "market", "latitude_formatted", "longitude_formatted"])
    )


def price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient-boosted nightly price model; a prediction for every current listing of the partner feed."""
    return models.price_model(current.latest_listing_state(typed_partner_rows(spark, tables_dir), [
        "id_formatted", "market", "room_type", "property_type", "price_formatted", "latitude_formatted",
        "longitude_formatted", "amenities_formatted", *models.PRICE_NUMERIC_FEATURES,
    ]))


# ---- further market reports -------------------------------------------------------------------


def availability_trend_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean availability of the listings scraped per market and month (one row per listing and scrape)."""
    return markets.availability_trend_by_month(per_scrape_rows(spark, tables_dir, [
        "id_formatted", "scrape_id", "market", "price_formatted", "availability_30_formatted",
        "availability_60_formatted", "availability_90_formatted", "availability_365_formatted",
    ]))


def host_response_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host responsiveness of the current listings per market."""
    return markets.host_response_by_market(current_rows(spark, tables_dir, [
        "id_formatted", "market", "host_response_rate_formatted", "host_response_time",
    ]))


def long_stay_share_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of current listings per market and room type that require a stay of 30 nights or more."""
    return markets.long_stay_share_by_market(current_rows(spark, tables_dir, [
        "id_formatted", "market", "room_type", "minimum_nights_formatted",
    ]))


def host_churn_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts present, new and gone per market and scrape, against the market's previous scrape."""
    return history.host_churn_by_market(
        per_scrape_rows(spark, tables_dir, ["id_formatted", "scrape_id", "market", "host_id_formatted"])
    )


def operator_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host accounts of the partner feed that belong to one operator, by shared licence numbers."""
    return host_groups.operator_groups(typed_partner_rows(spark, tables_dir))


def review_recency_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current listings per market whose latest review is more than a year older than their scrape."""
    return markets.review_recency_by_market(current_rows(spark, tables_dir, [
        "id_formatted", "scrape_id", "market", "last_review_date",
    ]))


def neighbourhood_supply_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per market and neighbourhood in the market's latest scrape month against a year before."""
    return markets.neighbourhood_supply_change(per_scrape_rows(spark, tables_dir, [
        "id_formatted", "scrape_id", "market", "neighbourhood_cleansed", "price_formatted",
    ]))
