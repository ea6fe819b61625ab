"""Reports over a prepared selection, and A/B splits that rank one bucket per segment."""

from pyspark.sql import functions as F

from parcelscope.operators import experiments, filters, network, segments
from parcelscope.plans import dashboard, inputs, reports
from tests.compare import assert_same, spark_frame

CARRIERS, ZONES = ["carrier  A", "Carrier F", "Carrier D"], ["Zone 01", "Zone 02", "Zone 05"]


def test_reports_take_a_prepared_selection(spark, sf001, scratch_dir):
    folder = inputs.prepare_tables(spark, sf001, scratch_dir, CARRIERS, ZONES)
    chosen = filters.filter_network(inputs.current(spark, sf001), CARRIERS, ZONES, keyed=True).persist()
    for job, wanted in (
        (reports.segment_stats, segments.segment_stats(chosen)),
        (reports.weekly_trend, network.weekly_trend(chosen)),
        (reports.carrier_scorecard, network.carrier_scorecard(chosen)),
        (reports.reallocation_impact, experiments.reallocation_impact(chosen)),
        (reports.network_kpis, reports.network_kpis(spark, sf001, CARRIERS, ZONES)),
    ):
        assert_same(spark_frame(job(spark, folder)), spark_frame(wanted))
    assert reports.risk_calibration(spark, folder).count() == chosen.select("carrier", "zone").distinct().count()
    plan = reports.weekly_trend(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert "delivery_id" not in plan.split("Relation")[0]  # nothing is deduplicated again


def test_selection_report_from_prepared_and_raw_tables(spark, sf001, scratch_dir):
    folder = inputs.prepare_tables(spark, sf001, scratch_dir)
    assert_same(spark_frame(reports.selection_report(spark, folder)), spark_frame(reports.selection_report(spark, sf001)))
    assert reports.selection_report(spark, folder, carriers=[]).count() == 0


def test_dashboard_plans_the_chosen_experiment(spark, sf001, scratch_dir):
    dashboard.dashboard_refresh(spark, sf001, CARRIERS, ZONES, out=scratch_dir, experiment=("Carrier F", "Zone 05"))
    wanted = experiments.experiment_plan(inputs.current(spark, sf001), "Carrier F", "Zone 05")
    assert_same(spark_frame(spark.read.parquet(f"{scratch_dir}/experiment_plan")), spark_frame(wanted))


def test_split_takes_the_first_rows_by_hash(spark, scratch_dir):
    """Arms equal those of ranking whole segments, without a shuffle of the deliveries."""
    rows = spark.range(60_000).select(
        F.col("id").alias("delivery_id"), F.when(F.col("id") % 3 > 0, "carrier a").alias("carrier"),
        F.when(F.col("id") < 59_990, "zone 01").when(F.col("id") < 59_999, "zone 02").otherwise("zone 03").alias("zone"), F.lit(0).alias("is_defect"),
    )
    rows.write.parquet(f"{scratch_dir}/rows")
    rows = spark.read.parquet(f"{scratch_dir}/rows")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for fraction in (0.0, 0.3, 0.5, 1.0):
            split = experiments.ab_split(rows, fraction)
            got = split.toPandas()
            ranked = rows.toPandas().assign(h=rows.select(F.xxhash64(F.lit(1), "delivery_id").alias("h")).toPandas().h)
            ranked = ranked.sort_values(["h", "delivery_id"])
            groups = ranked.groupby(["carrier", "zone"], dropna=False)
            control = groups.cumcount() < groups.delivery_id.transform("size").map(lambda n: round(n * fraction))
            assert set(got[got.arm == "control"].delivery_id) == set(ranked[control].delivery_id) and len(got) == len(ranked)
            assert "Exchange hashpartitioning" not in split._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
