"""Survival, prices at reviews, best offers and proposals on small made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from roomledger.operators import history, markets, quality
from roomledger.plans.public_release import placed_listings
from roomledger.spec import ColumnRule, ColumnSpec


def test_listings_still_online_count_as_at_risk_but_not_as_lost(spark):
    lives = [
        (1, " Town", "20190105", "20190104"), (2, "Town", "20190304", "20190104"), (3, "Town", "20190604", "20190404"),
        (4, "Town", "20190601", "20190104"), (5, None, "20180101", "20180101"), (6, None, "20190101", "20181201"),
    ]
    got = history.listing_survival(spark.createDataFrame(lives, "id_formatted int, market string, scrape_id string, first_scrape string"))
    rows = {(r.market, r.age_months): (r.at_risk, r.delisted, round(r.survival, 9)) for r in got.collect()}
    # Listings 3 and 4 are online in June; 1 went at age 0 and 2 at age 2, when 3 was at risk too.
    assert rows == {("Town", 0): (4, 1, 0.75), ("Town", 2): (3, 1, 0.5), (None, 0): (2, 1, 0.5)}


def test_a_review_takes_the_last_price_before_it(spark):
    day = lambda d: dt.date(2019, 1, d)
    rows = [
        (1, "20190105100000", 80.0, None), (1, "20190110100000", 0.0, day(10)), (1, "20190115100000", 95.0, day(10)),
        (1, "20190115120000", 99.0, day(15)), (1, "20190120100000", 70.0, day(2)), (2, "20190101000000", 0.0, day(3)),
    ]
    got = history.price_at_review(spark.createDataFrame(rows, "id_formatted int, scrape_id string, price_formatted double, last_review_date date"))
    assert {(r.id_formatted, r.review_date.day): (r.price, r.priced_in) for r in got.collect()} == {
        (1, 10): (80.0, "20190105100000"), (1, 15): (99.0, "20190115120000"), (1, 2): (None, None), (2, 3): (None, None)
    }


def test_best_offers_keep_equals_and_drop_beaten_ones(spark):
    rows = [
        (1, "X", 50.0, 90, 2), (2, "X ", 50.0, 90, 2), (3, "X", 50.0, 90, 1), (4, "X", 60.0, 90, 2), (5, "X", 60.0, 90, 3),
        (6, "X", 40.0, 10, 1), (7, "X", 45.0, 10, 2), (8, "X", 45.0, 20, 2), (9, "X", 0.0, 100, 9), (10, "X", 1.0, 0, 9), (11, None, 500.0, 1, 1),
    ]
    schema = "id_formatted int, market string, price_formatted double, review_scores_rating_formatted int, accommodates_formatted int"
    assert {r.id_formatted for r in markets.best_offers_by_market(spark.createDataFrame(rows, schema)).collect()} == {1, 2, 5, 6, 8, 11}


def test_proposed_rules_need_nine_fitting_values_in_ten(spark):
    rows = [("t", "1", "1.5", "1/2/2019", "{a}", "[b]", " ", "7") for _ in range(9)] + [("F ", "x", "$2", "soon", "{", " [c]\n", None, "y"), (None, "", None, None, None, None, None, "z")]
    names = ["flags", "ints", "decimals", "dates", "braces", "brackets", "nothing", "mixed"]
    raw = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    rules = spark.createDataFrame([("flags", "text"), ("other", "int")], "raw_name string, rule string")
    got = {r.raw_name: tuple(r)[1:] for r in quality.column_rule_proposal(raw, rules).collect()}
    assert got == {
        "flags": (10, "flag", 10, "text"), "ints": (10, "int", 9, None), "decimals": (10, "decimal", 10, None), "dates": (10, "date", 9, None),
        "braces": (10, "brace", 9, None), "brackets": (10, "bracket", 10, None), "nothing": (0, "text", 0, None), "mixed": (11, "text", 11, None),
    }


def test_format_drift_compares_shapes_with_the_month_before(spark):
    rows = [("20190101", "$1"), ("20190102", "$22"), ("20190103", None), ("20190104", "7"), ("20190401", "$5"), ("20190402", "5%"), ("20190501", "6%")]
    spec = ColumnSpec([ColumnRule(1, "price", "decimal", "price_formatted", "double"), ColumnRule(2, "scrape_id", "text", "scrape_id", "string")])
    got = quality.feed_format_drift(spark.createDataFrame(rows, "scrape_id string, price string"), spec).collect()
    # January: half "$9", a quarter NULL, a quarter "9". April: half "$9", half "9%". May: "9%" only.
    assert sorted(tuple(r) for r in got) == [("price", "2019-04", "2019-01", 0.5, 1), ("price", "2019-05", "2019-04", 0.5, 0)]


def test_released_places_are_shared_by_five_hosts(spark):
    fine = [(h, 50.0001, 8.0001) for h in (1, 2, 3, 4, 5, 5)]
    coarse = [(h, 50.0011 + h / 10000, 8.0001) for h in (1, 2, 3, 4)] + [(9, 50.0051, 8.0001), (1, 50.0001, 8.0501)]
    alone = [(1, -20.5, -20.5)] * 9 + [(7, None, 8.0), (8, 95.0, 8.0)]
    rows = [(*r, "Flat", 2, 10.0) for r in fine + coarse + alone]
    schema = "host_id_formatted int, latitude_formatted double, longitude_formatted double, room_type string, accommodates_formatted int, price_formatted double"
    got = placed_listings(spark.createDataFrame(rows, schema))
    assert got.columns == ["factor", "lat_cell", "lon_cell", "room_type", "accommodates", "price"]
    # The four hosts of one fine square and the fifth nearby share the next coarser one; a single listing further off is withheld.
    assert sorted(tuple(r)[:3] for r in got.collect()) == [(100, 5000, 800)] * 5 + [(1000, 50000, 8000)] * 6
