"""Edge cases of every conversion rule, in the failing and the NULL error mode.

All inputs are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from roomledger.functions import convert

ERROR = object()

CASES = {
    "decimal": [
        (None, 0.0), ("", 0.0), (" \t", 0.0), ("$1,250.00", 1250.0), (" $ 85.50 ", 85.5), ("1.5", 1.5),
        ("95%", 95.0), ("-$5.00", -5.0), ("{12", 12.0), ("1e3", 1000.0), ("1.234,56", 1.23456),
        ("{12}", ERROR), ("$", ERROR), ("N/A", ERROR), ("€10", ERROR), ("(5.00)", ERROR),
        ("1_000", ERROR), ("inf", ERROR), ("10d", ERROR), ("NaN", ERROR),
    ],
    "int": [
        (None, 0), ("", 0), ("  ", 0), ("100%", 100), ("1,125", 1125), ("-3", -3), ("+7", 7), ("007", 7),
        ("2147483647", 2147483647), ("2147483648", ERROR), ("2.0", ERROR), ("2.5", ERROR), ("1e3", ERROR),
        ("0x10", ERROR), ("N/A", ERROR), ("%", ERROR),
    ],
    "coord": [
        (None, None), ("", None), ("52.3702", 52.3702), (" -4.89 ", -4.89), ("52,37", None), ("999", 999.0),
        ("unknown", None),
    ],
    "date": [
        (None, None), ("", None), ("01/05/2018", dt.date(2018, 1, 5)), ("1/5/2018", dt.date(2018, 1, 5)),
        (" 1/5/2018", dt.date(2018, 1, 5)), ("01/05/2018 10:30", dt.date(2018, 1, 5)),
        ("02/29/2016", dt.date(2016, 2, 29)), ("02/30/2018", None), ("13/01/2018", None),
        ("2018-01-05", None), ("1/5/18", None), ("1/5/20189", None),
    ],
    "brace": [
        (None, None), ("", None), (" ", " "), ("{}", ""), ('{TV,"Cable TV",Wifi}', "TV,Cable TV,Wifi"),
        ('{TV,"translation missing: en.hosting_amenity_49","translation missing: en.hosting_amenity_50"}', "TV,,"),
        ('{"translation missing: en.hosting_amenity_51"}', "translation missing: en.hosting_amenity_51"),
        ('{"Washer, dryer",TV}', "Washer, dryer,TV"),
    ],
    "bracket": [
        (None, None), ("", None), ("[]", ""), ("['email', 'phone']", "email, phone"), ("None", "None"),
    ],
    "flag": [
        (None, False), ("", False), ("t", True), (" T ", True), ("\tt\n", True), ("f", False),
        ("true", False), ("1", False),
    ],
}


def _convert_one(spark, rule, value, on_error):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(convert.convert(rule, F.col("v"), "v", on_error).alias("out")).first()["out"]


@pytest.mark.parametrize("rule,value,expected", [(r, v, e) for r, cases in CASES.items() for v, e in cases])
def test_rule_null_mode(spark, rule, value, expected):
    got = _convert_one(spark, rule, value, "null")
    assert got == (None if expected is ERROR else expected)


@pytest.mark.parametrize(
    "rule,value", [(r, v) for r, cases in CASES.items() for v, e in cases if e is ERROR]
)
def test_rule_fail_mode_raises(spark, rule, value):
    with pytest.raises(PySparkException) as info:
        _convert_one(spark, rule, value, "fail")
    assert "unreadable" in str(info.value)


def test_all_rules_in_one_projection(spark):
    rows = [tuple(v for v, _ in [cases[i % len(cases)] for cases in CASES.values()]) for i in range(8)]
    cols = list(CASES)
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    out = df.select(*[convert.convert(c, F.col(c), c, "null").alias(c) for c in cols]).collect()
    assert len(out) == 8


def test_list_tokens_trim_and_drop_empty(spark):
    df = spark.createDataFrame([("TV, Wifi,,  ,Oven",), (None,), ("",)], "v string")
    got = [r[0] for r in df.select(convert.list_tokens(F.col("v"))).collect()]
    assert got == [["TV", "Wifi", "Oven"], None, []]


@pytest.mark.parametrize("rule", sorted(CASES))
@pytest.mark.parametrize("on_error", ["null", "fail"])
def test_sql_text_equals_column_functions(spark, rule, on_error):
    values = [v for v, e in CASES[rule] if on_error == "null" or e is not ERROR]
    values += ["'quote", "back\\slash", "\u0001x\u0001", "é 12 ", "１２"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    col_path = convert.convert(rule, F.col("v"), "v", "null" if on_error == "fail" else on_error)
    sql_path = F.expr(convert.convert_sql(rule, "v", "v", "null" if on_error == "fail" else on_error))
    rows = df.select(col_path.alias("a"), sql_path.alias("b")).collect()
    assert all(r["a"] == r["b"] for r in rows)
    if on_error == "fail":
        ok = [v for v, e in CASES[rule] if e is not ERROR]
        good = spark.createDataFrame([(v,) for v in ok], "v string")
        got = good.select(F.expr(convert.convert_sql(rule, "v", "v", "fail")).alias("b")).collect()
        assert [r["b"] for r in got] == [e for v, e in CASES[rule] if e is not ERROR]


@pytest.mark.parametrize("rule", ["int", "decimal"])
def test_readable_sql_agrees_with_conversion(spark, rule):
    values = [v for v, _ in CASES[rule]] + ["'x", "９"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(
        F.expr(convert.readable_sql(rule, "v")).alias("ok"),
        convert.convert(rule, F.col("v"), "v", "null").alias("value"),
        F.col("v"),
    ).collect()
    for r in rows:
        assert r["ok"] == (r["value"] is not None), r["v"]
