"""Sketches, samples, itemsets, rules, histories and models checked against brute force."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict

import duckdb
from pyspark.sql import functions as F

from roomledger import jobs, plain_sql
from roomledger.operators import amenities, models
from tests.conftest import data_dir


def _current(mid_dir, columns):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW listing_rows AS SELECT * FROM '{mid_dir}/listing_rows.parquet'")
    sql = plain_sql._PRELUDE + f"SELECT {', '.join(columns)} FROM latest"
    return con.sql(sql).fetchall()


def test_sample_exact_sizes_and_members(spark, mid_dir):
    got = jobs.sample_listings_by_market(spark, mid_dir, seed=1).collect()
    current = _current(mid_dir, ["id_formatted", "trim(market)"])
    by_market = defaultdict(set)
    for i, m in current:
        by_market[m].add(i)
    drawn = defaultdict(set)
    for r in got:
        assert r["id_formatted"] in by_market[r["market"]]
        drawn[r["market"]].add(r["id_formatted"])
    assert len({r["id_formatted"] for r in got}) == len(got)
    assert {m: len(s) for m, s in drawn.items()} == {m: math.ceil(0.1 * len(s)) for m, s in by_market.items()}
    other = {r["id_formatted"] for r in jobs.sample_listings_by_market(spark, mid_dir, seed=2).collect()}
    assert other != {r["id_formatted"] for r in got}


def test_approx_distinct_within_five_percent(spark, mid_dir):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW listing_rows AS SELECT * FROM '{mid_dir}/listing_rows.parquet'")
    exact = dict(((m, mo), n) for m, mo, n in con.sql(
        plain_sql._PRELUDE + "SELECT trim(market), substr(scrape_id,1,4)||'-'||substr(scrape_id,5,2), "
        "count(DISTINCT id_formatted) FROM typed GROUP BY 1, 2").fetchall())
    got = {(r["market"], r["month"]): r["approx_listings"] for r in
           jobs.approx_distinct_listings_by_market(spark, mid_dir).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] >= 1 and abs(got[k] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, mid_dir):
    prices = defaultdict(list)
    for m, p in _current(mid_dir, ["trim(market)", "price_formatted"]):
        if p > 0:
            prices[m].append(p)
    got = {r["market"]: r for r in jobs.approx_price_quantiles_by_market(spark, mid_dir).collect()}
    assert set(got) == set(prices)
    for m, values in prices.items():
        values.sort()
        n = len(values)
        assert got[m]["priced"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[m][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def _baskets(mid_dir):
    out = []
    for (a,) in _current(mid_dir, ["amenities_formatted"]):
        if a is not None:
            out.append(frozenset(t.strip() for t in a.split(",") if t.strip()))
    return out


def test_frequent_itemsets_support_and_closure(spark, mid_dir):
    baskets = _baskets(mid_dir)
    got = {tuple(r["items"]): r for r in jobs.amenity_frequent_itemsets(spark, mid_dir).collect()}
    need = 0.05 * len(baskets)
    for items, r in got.items():
        assert list(items) == sorted(items) and r["size"] == len(items)
        support = sum(1 for b in baskets if set(items) <= b)
        assert r["support"] == support and support >= need
        for k in range(1, len(items)):
            for sub in itertools.combinations(items, k):
                assert got[sub]["support"] >= support
    singles = Counter(t for b in baskets for t in b)
    assert {i[0] for i in got if len(i) == 1} == {t for t, c in singles.items() if c >= need}
    pairs = Counter(p for b in baskets for p in itertools.combinations(sorted(b), 2))
    assert {i for i in got if len(i) == 2} == {p for p, c in pairs.items() if c >= need}


def test_association_rules_formulas(spark, mid_dir):
    baskets = _baskets(mid_dir)
    n = len(baskets)

    def s(items):
        return sum(1 for b in baskets if set(items) <= b)

    rules = jobs.amenity_association_rules(spark, mid_dir).collect()
    assert rules
    for r in rules:
        whole = [*r["antecedent"], r["consequent"]]
        conf = s(whole) / s(r["antecedent"])
        assert math.isclose(r["support"], s(whole) / n, rel_tol=1e-9)
        assert math.isclose(r["confidence"], conf, rel_tol=1e-9) and conf >= 0.2
        assert math.isclose(r["lift"], conf * n / s([r["consequent"]]), rel_tol=1e-9)


def test_frequent_sets_of_baskets_in_many_tasks(spark):
    rng = random.Random(4)
    baskets = [[i for i in "abcdefg" if rng.random() < 0.6] for _ in range(300)]
    sets, total = amenities.frequent_sets(spark.createDataFrame([(b,) for b in baskets], "items array<string>").repartition(7), 0.2)
    supports = {s: sum(set(s) <= set(b) for b in baskets) for k in range(1, 8) for s in itertools.combinations("abcdefg", k)}
    assert total == 300
    assert {tuple(r["items"]): r.support for r in sets.collect()} == {s: n for s, n in supports.items() if n >= 60}
    nothing, total = amenities.frequent_sets(spark.createDataFrame([], "items array<string>"), 0.2)
    assert (nothing.count(), total) == (0, 0)


def test_price_history_law(spark, mid_dir):
    rows = jobs.price_change_history(spark, mid_dir).orderBy("id_formatted", "valid_from").collect()
    by_listing = defaultdict(list)
    for r in rows:
        by_listing[r["id_formatted"]].append(r)
    for periods in by_listing.values():
        for a, b in zip(periods, periods[1:]):
            assert a["valid_to"] == b["valid_from"] and a["price"] != b["price"]
        assert periods[-1]["valid_to"] is None


def test_price_model_learns_a_planted_signal(spark):
    # Made-up listings whose price follows capacity and room type, plus noise.
    rows = []
    for i in range(600):
        cap = 1 + i % 6
        room = ["Entire home/apt", "Private room", "Shared room"][i % 3]
        price = 30.0 * cap * (2.0 if room == "Entire home/apt" else 1.0) + (i * 7919 % 13)
        rows.append((1000 + i, "Town", room, "Flat", price, 10.0 + i % 5 * 0.01, 20.0, "TV,Wifi", cap,
                     1 + cap // 2, cap, 1.0, 1, 1, 3, 90, 200))
    cols = ["id_formatted int", "market string", "room_type string", "property_type string",
            "price_formatted double", "latitude_formatted double", "longitude_formatted double",
            "amenities_formatted string"] + [f"{c} {'double' if c == 'bathrooms_formatted' else 'int'}"
                                             for c in models.PRICE_NUMERIC_FEATURES]
    current = spark.createDataFrame(rows, ", ".join(cols))
    scored = models.price_model(current)
    assert scored.count() == 600
    held = scored.where("holdout")
    mean = scored.where("not holdout").agg(F.avg(F.log1p("price"))).first()[0]
    err = held.agg(
        F.sqrt(F.avg(F.pow(F.log1p("price") - F.log1p("predicted_price"), 2))).alias("model"),
        F.sqrt(F.avg(F.pow(F.log1p("price") - F.lit(mean), 2))).alias("baseline"),
    ).first()
    assert err["model"] < 0.5 * err["baseline"]


def test_price_model_on_the_partner_feed(spark):
    tables_dir = data_dir("sf0.1")
    rows = jobs.price_model(spark, tables_dir).collect()
    held = [r for r in rows if r.holdout and r.price > 0]
    trained = [r.price for r in rows if not r.holdout]
    assert all(r.holdout for r in rows if r.price == 0) and all(r.predicted_price is not None for r in rows)
    assert 0.15 <= len(held) / (len(held) + len(trained)) <= 0.25
    mean = sum(trained) / len(trained)
    error = sum(abs(r.predicted_price - r.price) for r in held) / len(held)
    assert error <= 0.7 * sum(abs(mean - r.price) for r in held) / len(held)


def test_price_model_keeps_texts_and_ignores_held_out_prices(spark):
    # Made-up listings; two runs differ only in the prices of held-out ones.
    schema = "id_formatted int, market string, room_type string, property_type string, price_formatted double, " \
        "latitude_formatted double, longitude_formatted double, amenities_formatted string, " \
        + ", ".join(f"{c} {'double' if c == 'bathrooms_formatted' else 'int'}" for c in models.PRICE_NUMERIC_FEATURES)
    rows = [(i, " Town", None, "Flat", 20.0 * (i % 6), None, None, None, i % 6, 1, 1, 1.0, 1, 1, 3, 90, 200) for i in range(60)]
    first = {r.id_formatted: r for r in models.price_model(spark.createDataFrame(rows, schema), max_iter=2).collect()}
    changed = [(*r[:4], 999.0, *r[5:]) if first[r[0]].holdout and r[4] else r for r in rows]
    second = models.price_model(spark.createDataFrame(changed, schema), max_iter=2).collect()
    assert all(r.predicted_price == first[r.id_formatted].predicted_price for r in second)
    assert {(r.market, r.room_type) for r in second} == {(" Town", None)}
    unpriced = models.price_model(spark.createDataFrame(rows[:1], schema)).first()
    assert unpriced.holdout and unpriced.predicted_price == 0


def test_location_clusters_part_planted_groups_and_cover_located_listings(spark, mid_dir):
    # Made-up listings: two dense groups 3 km apart in one market, one in another, one without coordinates.
    places = {"a": ("X", 50.0, 8.0), "b": ("X", 50.03, 8.0), "c": ("Y", 50.0, 8.0)}
    rows = [
        (n * 100 + i, market, lat + (i % 5 - 2) * 0.0005, lon + (i // 5 - 2) * 0.0005)
        for n, (market, lat, lon) in enumerate(places.values()) for i in range(25)
    ]
    schema = "id_formatted int, market string, latitude_formatted double, longitude_formatted double"
    got = models.listing_location_clusters(spark.createDataFrame([*rows, (999, "X", None, 8.0)], schema)).collect()
    areas = {n: {r["cluster"] for r in got if r["id_formatted"] // 100 == n} for n in range(3)}
    assert len(got) == 75 and all(len(a) == 1 for a in areas.values()) and len(set.union(*areas.values())) == 3
    jobs_rows = jobs.listing_location_clusters(spark, mid_dir).collect()
    located = [r for r in _current(mid_dir, ["id_formatted", "latitude_formatted", "longitude_formatted"])
               if r[1] is not None and r[2] is not None and abs(r[1]) <= 90 and abs(r[2]) <= 180]
    assert sorted(r["id_formatted"] for r in jobs_rows) == sorted(r[0] for r in located)
    assert all(r["distance_km"] < 60 for r in jobs_rows)


def test_bucketed_sample_equals_full_ranking(spark):
    from pyspark.sql import Window

    from roomledger.operators import estimates

    # Made-up listings: one market holding most rows, a small one and a NULL market.
    rows = [(i, "Big") for i in range(2000)] + [(5000 + i, "Small") for i in range(7)] + [(9000, None), (9001, None)]
    current = spark.createDataFrame(rows, "id_formatted int, market string")
    for buckets in (1, 4, 64):
        got = {(r[0], r[1]) for r in estimates.sample_listings_by_market(current, 0.1, 9, buckets).collect()}
        keyed = current.select("id_formatted", "market", estimates._uniform_key(9).alias("u"))
        w = Window.partitionBy("market").orderBy("u", "id_formatted")
        full = keyed.withColumn("r", F.row_number().over(w)).withColumn(
            "n", F.count(F.lit(1)).over(Window.partitionBy("market")))
        expected = {(r[0], r[1]) for r in full.where(F.col("r") <= F.ceil(F.col("n") * 0.1)).select(
            "id_formatted", "market").collect()}
        assert got == expected
        assert len(got) == 200 + 1 + 1
