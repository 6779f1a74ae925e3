"""The command-line runner finds every (spark, data_dir) job and runs one."""

import os

from ledgerframe import cli


def test_lists_jobs(capsys):
    assert cli.main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "trailing_stats_job" in listed and "occupancy_groups" in listed and len(listed) >= 55


def test_runs_a_job(spark, sf001, tmp_path):
    out = os.path.join(tmp_path, "out")
    assert cli.main(["daily_totals", "--data", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 40
