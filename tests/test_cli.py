"""The command line runs a job and writes its result."""

from __future__ import annotations

import os
import tempfile

from roomledger.__main__ import job_names, main


def test_cli_writes_a_job_result(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(), "out")
    main(["amenity_frequency", small_dir, "--output", out])
    assert spark.read.parquet(out).count() > 0
    assert "listings_load" in job_names() and "raw_rows" not in job_names()
