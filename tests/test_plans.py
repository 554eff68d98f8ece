"""Plan shape: typing and exploding stay narrow and JVM-side; reads prune columns."""

from __future__ import annotations

import contextlib
import io

from roomledger import jobs
from roomledger.operators import lists


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_typing_and_explode_have_no_shuffle_or_python(spark, small_dir):
    typed = jobs.typed_rows(spark, small_dir)
    mapping = lists.amenity_mapping(typed)
    for df in (typed, mapping):
        plan = _plan(df)
        assert "Exchange" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan


def test_reports_read_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.availability_by_room_type(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "description" not in scan and "availability_30" in scan


def test_top_k_limits_before_the_shuffle(spark, small_dir):
    plan = _plan(jobs.top_rated_listings_per_market(spark, small_dir))
    assert plan.count("WindowGroupLimit") >= 1
