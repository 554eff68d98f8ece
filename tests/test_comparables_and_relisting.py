"""Nearest comparables and relisted homes against comparing everything, on listings made up for the tests."""

from __future__ import annotations

import math
import random

from roomledger.operators.comparables import price_comparables
from roomledger.operators.relisting import relisted_listings


def km(a, b):
    (la, lo), (lb, ln) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ln - lo) / 2) ** 2
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(h)))


def test_comparables_equal_brute_force_everywhere_on_the_globe(spark):
    rng = random.Random(2)
    places = [(0.0, 0.0)] * 12 + [(52.5 + rng.gauss(0, 0.02), 13.4 + rng.gauss(0, 0.02)) for _ in range(250)]
    places += [(rng.uniform(-17, -16), rng.choice([179.99, -179.99]) + rng.uniform(-0.01, 0.01)) for _ in range(40)]  # both sides of the date line
    places += [(rng.uniform(89.9, 90), rng.uniform(-180, 180)) for _ in range(30)] + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    places += [(-90.0, 0.0), (90.0, 180.0), (0.0, -180.0), (91.0, 0.0), (None, 5.0), (5.0, 181.0)]
    rows = [(i, rng.choice(["Flat", "Flat", None, ""]), rng.choice([2, 2, 2, 4]), rng.choice([0.0, 50.0 + i]), *p) for i, p in enumerate(places)]
    rows += [(1000, "Alone", 9, 10.0, 1.0, 1.0), (1001, "Pair", 9, 10.0, 1.0, 1.0), (1002, "Pair", 9, 0.0, 60.0, 1.0)]
    schema = "id_formatted int, room_type string, accommodates_formatted int, price_formatted double, latitude_formatted double, longitude_formatted double"
    got = {}
    for r in price_comparables(spark.createDataFrame(rows, schema)).collect():
        got.setdefault(r.id_formatted, {})[r.rank] = (r.distance_km, r.comparable_id, r.comparable_price)
    kept = [r for r in rows if r[4] is not None and abs(r[4]) <= 90 and abs(r[5]) <= 180]
    for i, kind, size, _, *place in kept:
        near = sorted((km(place, r[4:]), r[0], r[3]) for r in kept if r[0] != i and r[1:3] == (kind, size) and r[3] > 0)[:5]
        found = [got.get(i, {})[k] for k in range(1, len(near) + 1)]
        assert [round(d, 6) for d, *_ in found] == [round(d, 6) for d, *_ in near]
        assert all(round(km(place, next(r[4:] for r in kept if r[0] == other)), 6) == round(d, 6) for d, other, _ in found)
        assert len(got.get(i, {})) == len(near)
    assert got[1002][1][1] == 1001 and 1001 not in got and 1000 not in got


def relisted(spark, rows):
    schema = "id_formatted int, scrape_id string, latitude_formatted double, longitude_formatted double, description string"
    return {r.id_formatted: tuple(r)[1:] for r in relisted_listings(spark.createDataFrame(rows, schema)).collect()}


def test_relisted_homes_equal_brute_force(spark):
    rng = random.Random(8)
    words = [f"word{i}" for i in range(60)]
    rows, texts = [], []
    for i in range(160):
        text = rng.choice(texts).copy() if texts and rng.random() < 0.7 else rng.sample(words, rng.randint(1, 25))
        for _ in range(rng.randrange(4)):
            text[rng.randrange(len(text))] = rng.choice(words)
        texts.append(text)
        month, lat, lon = rng.randrange(1, 9), 50 + rng.randrange(4) * 0.002, 8 + rng.randrange(3) * 0.003
        rows += [(i, f"2019{m:02d}", lat, lon, ", ".join(text).title()) for m in range(month, month + rng.randint(1, 2))]
    first, last = {}, {}
    for row in rows:
        first.setdefault(row[0], row)
        last[row[0]] = row
    expected = {}
    for b in first.values():
        matches = []
        for a in last.values():
            x, y = set(a[4].lower().split(", ")), set(b[4].lower().split(", "))
            if a[1] < b[1] and km(a[2:4], b[2:4]) <= 0.3 and 10 * len(x & y) >= 6 * len(x | y):
                matches.append((len(x & y) / len(x | y), a[1], -a[0]))
        if matches:
            similarity, seen, other = max(matches)
            expected[b[0]] = (-other, similarity, seen, b[1])
    assert relisted(spark, rows) == expected and len(expected) > 20


def test_only_gone_listings_nearby_with_words_count(spark):
    text = "Bright flat, 60 m² by the river"
    rows = [
        (1, "201901", 50.0, 8.0, text), (2, "201903", 50.001, 8.0, text.upper().replace(",", "!")),  # comes back
        (3, "201903", 50.01, 8.0, text), (4, "201901", 50.001, 8.0, text),  # too far; there at the same time
        (5, "201903", 50.0, 8.0, "..."), (6, "201901", 50.0, 8.0, "!"), (7, "201904", None, 8.0, text), (8, "201904", 50.0, 8.0, None),
    ]
    assert relisted(spark, rows) == {2: (1, 1.0, "201901", "201903")}
    assert relisted(spark, []) == {}
