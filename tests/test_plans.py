"""Physical plans: what reaches the scan, which join strategy, where Python runs."""

from rostersnap.plans import publish, reports
from rostersnap.plans.ingest import ingest_latest
from rostersnap.plans.inputs import authorities, exclusion_rows
from rostersnap.sources.landing import land_snapshots


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_newest_snapshot_filter_reaches_the_parquet_scan(spark, tables):
    plan = _plan(publish.clean_latest_snapshot(spark, tables))
    assert "PushedFilters: [IsNotNull(snapshot_file), EqualTo(snapshot_file," in plan
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_ingest_plan_broadcasts_lookup_and_never_shuffles_roster_rows(spark, tables, scratch):
    land_snapshots(exclusion_rows(spark, tables), f"{scratch}/landing")
    df = ingest_latest(spark, f"{scratch}/landing", "excl", authorities(spark, tables))
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    roster_side = plan.split("BroadcastExchange")[0]
    assert "Exchange hashpartitioning" not in roster_side
    assert "Python" not in plan


def test_report_reads_only_needed_columns(spark, tables):
    plan = _plan(reports.exclusions_by_year(spark, tables))
    assert "ReadSchema: struct<snapshot_file:string,EXCLDATE:string>" in plan
