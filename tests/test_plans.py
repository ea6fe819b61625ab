"""Plan shape: reports stay in the JVM, read the facts once, broadcast only the
small lookups, and give the same answer however the input is partitioned."""

import pytest

from parcelscope.operators import network, segments
from parcelscope.operators.current import current_deliveries
from parcelscope.plans import reports, sql
from parcelscope.plans.inputs import reports as read_reports
from tests.compare import assert_same, spark_frame


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def _scans(plan: str) -> int:
    return sum(1 for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line.split("(")[0])


@pytest.mark.parametrize("job", [
    reports.segment_stats, reports.segment_ratio_to_avg, reports.defect_rate_by_zone, reports.defect_rate_by_hour,
    reports.executive_brief_facts, reports.cost_summary, reports.defect_heatmap, reports.carrier_scorecard,
    reports.weekly_segment_trend, reports.ab_split, reports.validate_deliveries, reports.key_variants_audit,
])
def test_reports_run_in_the_jvm_with_one_fact_scan(spark, sf001, job):
    plan = _final_plan(job(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert _scans(plan) == 1, plan


def test_screen_subquery_reuses_the_deduplicating_shuffle(spark, sf001):
    plan = _final_plan(sql.high_defect_screen_job(spark, sf001))
    assert "ReusedExchange" in plan


def test_lookups_are_broadcast(spark, sf001):
    plan = _final_plan(reports.score_defect_risk(spark, sf001))
    assert plan.count("BroadcastHashJoin") == 2


def test_scan_reads_only_needed_columns(spark, sf001):
    df = reports.otd_by_carrier(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    schema_lines = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schema_lines and all("total_cost" not in line and "zone" not in line for line in schema_lines)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    raw = read_reports(spark, sf001)
    for shuffled in (raw.repartition(7), raw.repartition(3, "carrier")):
        for op in (segments.segment_stats, network.network_kpis, network.daily_network_kpis):
            a = spark_frame(op(current_deliveries(raw)))
            b = spark_frame(op(current_deliveries(shuffled)))
            assert_same(a, b, rel=0.0)
