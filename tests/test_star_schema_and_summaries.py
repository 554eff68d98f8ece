"""Tables that keep what earlier loads gave: place keys and monthly summaries. The listings are made up."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from roomledger.plans import listing_summaries, star_schema

SCHEMA = (
    "id_formatted int, scrape_id string, host_id_formatted int, host_name string, market string, "
    "neighbourhood_cleansed string, zipcode string, price_formatted double, availability_30_formatted int"
)
ROWS = [
    (1, "201901", 7, "Old", "X", "North", "1", 10.0, 3), (2, "201901", 7, "New", "X", "North", None, 11.0, 4),
    (3, "201901", 7, "Other", "X", None, None, 12.0, 5), (4, "201901", 8, None, "X", "North", "1", 13.0, 6),
]


def keys(rows):
    return {(r.market, r.neighbourhood_cleansed, r.zipcode): r.place_key for r in rows}


def test_place_keys_last_and_new_places_get_new_ones(spark):
    prefix = f"star_{uuid.uuid4().hex[:8]}"
    star_schema.load_star_schema(spark.createDataFrame(ROWS, SCHEMA), "rentals", prefix)
    first = star_schema.read_star_schema(spark, "rentals", prefix).collect()
    assert len(first) == 4 and len(set(keys(first).values())) == len(keys(first)) == 3
    assert {(r.host_id_formatted, r.host_name) for r in first} == {(7, "Old"), (8, None)}

    later = [*ROWS[1:], (3, "201902", 7, "Newest", " X", None, None, 12.0, 5), (9, "201902", 9, "Nine", None, None, None, 1.0, 1)]
    star_schema.load_star_schema(spark.createDataFrame(later, SCHEMA), "rentals", prefix)
    second = star_schema.read_star_schema(spark, "rentals", prefix).collect()
    assert len(second) == 5 and (7, "Newest") in {(r.host_id_formatted, r.host_name) for r in second}
    assert keys(first).items() <= (keys(second) | keys(first)).items() and len(set((keys(second) | keys(first)).values())) == 5
    assert all(keys(second).get(place, key) == key for place, key in keys(first).items())


def test_facts_without_a_host_are_not_published(spark):
    facts = spark.createDataFrame([(1, 5)], "host_id_formatted int, place_key long")
    with pytest.raises(ValueError, match="without a host"):
        star_schema.check_links(facts, facts.where("false"), facts)


def test_summaries_answer_any_period_and_take_late_rows(spark):
    table = f"summaries_{uuid.uuid4().hex[:8]}"
    rows = [(i, f"{2018 + m // 12}{m % 12 + 1:02d}01000000", " X") for m in range(15) for i in range(m * 10, m * 10 + 40)]
    feed = spark.createDataFrame(rows, "id_formatted int, scrape_id string, market string")
    early = feed.where("scrape_id <> '20180301000000'")
    listing_summaries.update_listing_summaries(early, "rentals", table)
    listing_summaries.update_listing_summaries(feed.where("scrape_id = '20180301000000'"), "rentals", table)  # comes late
    stored = listing_summaries.update_listing_summaries(early.where(F.col("id_formatted") < 50), "rentals", table)  # comes again
    assert stored.count() == 15
    for months in (1, 12):
        got = {r.month: r.approx_listings for r in listing_summaries.rolling_distinct_listings(stored, months).collect()}
        for m in range(15):
            exact = len({i for k in range(max(0, m - months + 1), m + 1) for i in range(k * 10, k * 10 + 40)})
            assert abs(got[f"{2018 + m // 12}-{m % 12 + 1:02d}"] - exact) <= 0.05 * exact
        assert len(got) == 15
