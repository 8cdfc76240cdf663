"""The command line lists jobs and runs one."""

from __future__ import annotations

from biblioflow.__main__ import available_jobs, main


def test_lists_every_job_with_the_job_signature(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "avg_collaborators" in names and "stream_latest_areas" in names
    assert set(names) == set(available_jobs())


def test_runs_a_job_and_writes_its_table(spark, small_dir, tmp_path, capsys):
    out = str(tmp_path / "areas")
    assert main(["papers_per_area", small_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 5
