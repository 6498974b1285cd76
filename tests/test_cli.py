from rostersnap.__main__ import jobs, main


def test_cli_lists_every_job_and_runs_one(spark, tables, scratch, capsys):
    names = jobs()
    assert {"ingest_latest_exclusions", "stable_record_ids", "exclusions_by_state", "roster_screening"} <= set(names)
    assert main(["jobs"]) == 0
    assert capsys.readouterr().out.split() == sorted(names)
    assert main(["run", "exclusions_by_year", tables, "--out", f"{scratch}/by_year"]) == 0
    assert spark.read.parquet(f"{scratch}/by_year").count() > 0
