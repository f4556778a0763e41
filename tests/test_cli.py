"""The command line runs a job over a table folder and writes its result."""

from __future__ import annotations

from binwise.__main__ import _job_table, main


def test_jobs_listed():
    table = _job_table()
    assert {"bin_allocation", "refresh_summary", "stream_tag_queue"} <= set(table)
    assert "open_store" not in table and "erp_tables" not in table


def test_writes_output(spark, sf0001, tmp_path):
    out = str(tmp_path / "depth")
    assert main(["max_bin_depth", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).first()["max_bin_rank"] >= 1


def test_passes_run_stamp(spark, sf0001, tmp_path):
    out = str(tmp_path / "summary")
    assert main(["refresh_summary", sf0001, "--run-ts", "2027-01-04 18:00", "--output", out]) == 0
    stamps = {r["loaded_at"] for r in spark.read.parquet(out).collect()}
    assert stamps == {"04/01/2027 18:00"}
