"""The command line runs a job and writes its result."""

import os
import tempfile

import pytest

from stockshift.__main__ import find_job, find_store_job, main
from tests.helpers import norm_rows


def test_cli_writes_job_result(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="stockshift-cli-"), "class_codes")
    assert main(["class_codes", sf001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == find_job("class_codes")(spark, sf001).count()


def test_reports_read_the_named_store(spark, sf001):
    root = tempfile.mkdtemp(prefix="stockshift-cli-")
    for i, job in enumerate(("load_receipts", "load_returns", "load_receipts", "movement_report", "returns_report")):
        assert main([job, sf001, "--store", f"{root}/store", "--output", f"{root}/{i}-{job}"]) == 0
    for i, job in ((3, "movement_report"), (4, "returns_report")):
        assert norm_rows(spark.read.parquet(f"{root}/{i}-{job}").collect()) == norm_rows(find_job(job)(spark, sf001).collect())


def test_cli_unknown_job():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    with pytest.raises(SystemExit):
        find_store_job("size_values")
