"""The command line lists jobs and runs one over a data folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from platterstat.__main__ import main
from tests.conftest import data_root


def test_list_and_run(spark, capsys):
    assert main(["--list"]) == 0
    assert "top_failing_models" in capsys.readouterr().out
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "result")
    assert main(["top_failing_models", os.path.join(data_root(), "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_length_and_counts_are_passed_on(spark):
    root, data = tempfile.mkdtemp(prefix="run-"), os.path.join(data_root(), "sf0.01")
    assert main(["top_failing_models", data, "--k", "3", "--out", f"{root}/models"]) == 0
    assert spark.read.parquet(f"{root}/models").count() == 3
    assert main(["vault_daily_failures", data, "--counts", "1", "2", "--out", f"{root}/days"]) == 0
    counts = {r["count"] for r in spark.read.parquet(f"{root}/days").select("count").collect()}
    assert counts == {1, 2}
    with pytest.raises(SystemExit):
        main(["latest_readings", data, "--k", "3"])
