"""Properties of the conversions and explodes over generated values."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roomledger.functions import convert
from roomledger.operators.lists import explode_list

FAST = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _money(value: float, dollar: bool, thousands: bool, pad: bool) -> str:
    text = f"{value:,.2f}" if thousands else f"{value:.2f}"
    text = ("$" + text) if dollar else text
    if text.startswith("$-"):
        text = "-$" + text[2:]
    return f"  {text} " if pad else text


@FAST
@given(st.lists(st.tuples(st.integers(-10**7, 10**7), st.booleans(), st.booleans(), st.booleans()), min_size=1, max_size=20))
def test_formatted_money_reads_back(spark, values):
    rows = [(_money(cents / 100, d, t, p), cents / 100) for cents, d, t, p in values]
    df = spark.createDataFrame(rows, "raw string, expected double")
    got = df.select(convert.to_decimal(F.col("raw"), "raw").alias("v"), "expected").collect()
    assert all(abs(r["v"] - r["expected"]) < 1e-9 for r in got)


@FAST
@given(st.lists(st.tuples(st.integers(-2**31, 2**31 - 1), st.sampled_from(["", "%", " "]), st.booleans()), min_size=1, max_size=20))
def test_formatted_int_reads_back(spark, values):
    rows = [((f"{n:,}" if comma else str(n)) + suffix, n) for n, suffix, comma in values]
    df = spark.createDataFrame(rows, "raw string, expected long")
    got = df.select(convert.to_int(F.col("raw"), "raw").alias("v"), "expected").collect()
    assert all(r["v"] == r["expected"] for r in got)


token = st.text(alphabet=st.characters(blacklist_characters=",", blacklist_categories=("Cs",)), max_size=6)


@FAST
@given(st.lists(st.one_of(st.none(), st.lists(token, min_size=1, max_size=5).map(",".join)), min_size=1, max_size=15))
def test_explode_yields_one_more_row_than_commas(spark, lists):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lists)], "k int, v string")
    counts = {r["k"]: r["count"] for r in explode_list(df, "v", ["k"]).groupBy("k").count().collect()}
    for i, v in enumerate(lists):
        assert counts.get(i, 0) == (0 if v is None else v.count(",") + 1)


@FAST
@given(st.lists(st.one_of(st.none(), st.text(max_size=8)), min_size=0, max_size=15))
def test_every_rule_keeps_row_count(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rules = ["coord", "date", "flag", "brace", "bracket", "text"]
    out = df.select(*[convert.convert(r, F.col("v"), "v").alias(r) for r in rules])
    assert out.count() == len(values)
