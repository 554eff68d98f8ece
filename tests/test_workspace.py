"""Jobs keep their files under the session's shared checkpoint folder."""

from __future__ import annotations

from roomledger import workspace


def test_run_dirs_live_under_the_checkpoint_folder(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert workspace.shared_root(spark) == root.rstrip("/")
    first = workspace.new_run_dir(spark, "job")
    second = workspace.new_run_dir(spark, "job")
    assert first.startswith(root.rstrip("/") + "/") and first != second


def test_stable_dirs_are_found_again(spark):
    a = workspace.stable_dir(spark, "stream", "/data/feed")
    assert a == workspace.stable_dir(spark, "stream", "/data/feed")
    assert a != workspace.stable_dir(spark, "stream", "/data/other")


def test_databases_are_created_in_the_shared_warehouse(spark):
    workspace.ensure_database(spark, "wstest")
    location = [r for r in spark.sql("DESCRIBE DATABASE wstest").collect() if r[0] == "Location"][0][1]
    assert spark.conf.get("spark.sql.warehouse.dir").split(":")[-1] in location
