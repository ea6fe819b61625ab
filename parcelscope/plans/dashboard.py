"""The dashboard refresh: every result set of the four dashboard tabs for one
carrier and zone selection, written to one folder.

The keyed current deliveries are computed once and written to the output folder;
every result set then reads that stored table, so the deduplicating aggregation
runs once and a lost executor costs a re-read, not a recomputation.  The segment
table, shared by several result sets, is stored the same way.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from parcelscope.operators import cost, experiments, filters, network, risk, segments
from parcelscope.plans.inputs import carrier_rates, current, stored, zone_multipliers
from parcelscope.plans.sql import high_defect_screen
from parcelscope.session import run_folder


def dashboard_refresh(
    spark: SparkSession,
    tables_dir: str,
    carriers=None,
    zones=None,
    out: str | None = None,
    seg_table_zones: list[str] | None = None,
    max_parallel_jobs: int = 8,
    experiment: tuple[str, str] = ("Carrier B", "Zone 02"),
) -> DataFrame:
    """Compute and write every dashboard result set for the selection; returns one
    row per result set with its name, path and row count.  ``experiment`` is the carrier
    and zone to plan an experiment for; outside the selection it has no plan."""
    out = out or run_folder(spark, "dashboard_refresh")
    everything = stored(current(spark, tables_dir), f"{out}/_current")
    selected = filters.filter_network(everything, carriers, zones, keyed=True)
    seg = stored(segments.segment_stats(selected), f"{out}/_segments")
    scored = risk.score_defect_risk(
        selected.select("delivery_id", "carrier", "zone", "hour", "is_defect"),
        carrier_rates(spark, tables_dir), zone_multipliers(spark, tables_dir),
    )
    results = {
        # Experiment planner.  The split takes several jobs, one after the other, so it starts
        # first and runs beside the other result sets.
        "ab_readout": lambda: experiments.ab_readout(experiments.ab_split(selected)),
        "experiment_plan": experiments.experiment_plan(selected, *experiment),
        "top_reallocations": experiments.top_reallocations(seg),
        "reallocation_summary": experiments.reallocation_summary(seg),
        # Overview
        "network_kpis": network.network_kpis(selected),
        "otd_by_carrier": network.otd_by_carrier(selected),
        "defect_rate_by_zone": network.defect_rate_by_zone(selected),
        "weekly_trend": network.weekly_trend(selected),
        "weekly_cost_trend": cost.weekly_cost_trend(selected),
        # Defect analysis
        "defect_heatmap": segments.defect_heatmap(seg, seg_table_zones),
        "defect_type_breakdown": network.defect_type_breakdown(selected),
        "defect_rate_by_hour": network.defect_rate_by_hour(selected),
        "high_defect_screen": high_defect_screen(everything),
        "defect_cluster_summary": segments.defect_cluster_summary(seg),
        "top_defect_segments": segments.top_defect_segments(seg),
        # Cost analytics
        "quality_cost_segments": segments.quality_cost_segments(seg),
        "redelivery_cost_by_carrier": cost.redelivery_cost_by_carrier(selected),
        "top_cost_segments": segments.top_cost_segments(seg),
        "cost_summary": cost.cost_summary(selected),
        "executive_brief_facts": network.executive_brief_facts(selected),
        "risk_calibration": risk.risk_calibration(scored),
    }

    def write(item):
        name, df = item
        df = df() if callable(df) else df
        path = f"{out}/{name}"
        df.write.mode("overwrite").parquet(path)
        return name, path, spark.read.parquet(path).count()

    # The result sets are small, independent jobs: submit them together so the
    # cluster runs them side by side.
    with ThreadPoolExecutor(max_workers=max_parallel_jobs) as pool:
        written = list(pool.map(write, results.items()))
    return spark.createDataFrame(written, "result_set string, path string, rows long")
