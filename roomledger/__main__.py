"""Run one job from the command line: ``python -m roomledger JOB TABLES_DIR [--output PATH | --show N]``.

The session comes from ``SparkSession.builder.getOrCreate()``, so the same
command works under ``spark-submit`` with the cluster's own settings; the
web UI is left off. With
``--output`` the result is written as Parquet (replacing that folder);
otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from roomledger import jobs

HELPERS = {"raw_rows", "column_spec", "typed_rows", "current_rows", "per_scrape_rows"}


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in HELPERS
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roomledger", description="Run one roomledger job.")
    parser.add_argument("job", choices=job_names(), help="job to run")
    parser.add_argument("tables_dir", help="folder holding listing_rows, feed_files and column_rules")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    named = parser.add_argument_group("csv_folder_load")
    named.add_argument("--exports", help="CSV file or folder to load")
    for option in ("--database", "--listings-table", "--mapping-table"):
        named.add_argument(option, help="name to publish under")
    args = parser.parse_args(argv)
    options = {k: v for k in ("exports", "database", "listings_table", "mapping_table") if (v := getattr(args, k))}
    if ("exports" in options) != (args.job == "csv_folder_load") or (options and "exports" not in options):
        parser.error("csv_folder_load needs --exports; other jobs take none of its options")

    spark = (
        SparkSession.builder.appName(f"roomledger-{args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = getattr(jobs, args.job)(spark, args.tables_dir, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
