"""Report jobs over one tables folder: network, segment, cost, trend, experiment,
risk, approximate and feed-quality reports.  Each job carries only the columns its
report needs through the deduplicating shuffle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from parcelscope.operators import (
    approx,
    clusters,
    cost,
    experiments,
    filters,
    hindsight,
    network,
    quality,
    reallocation,
    risk,
    segments,
    selection,
    settlement,
    trends,
)
from parcelscope.plans.inputs import (
    SEGMENT_COLUMNS,
    carrier_rates,
    current,
    raw_outcomes,
    reports,
    stored,
    zone_multipliers,
)
from parcelscope.session import run_folder


def _segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.segment_stats(current(spark, tables_dir, SEGMENT_COLUMNS))


# Segments
def segment_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries, defects, redelivery cost and defect rate per segment."""
    return _segments(spark, tables_dir)


def segment_ratio_to_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each segment's rate against the unweighted mean of segment rates."""
    return segments.segment_ratio_to_avg(_segments(spark, tables_dir)).select(
        "carrier", "zone", "deliveries", "defects", "defect_rate", "net_avg", "ratio_to_avg"
    )


def top_defect_segments(spark: SparkSession, tables_dir: str, k: int = 23) -> DataFrame:
    """The k worst segments by defect rate."""
    return segments.top_defect_segments(_segments(spark, tables_dir), k)


def top_cost_segments(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """The k costliest segments as the cost table shows them."""
    return segments.top_cost_segments(_segments(spark, tables_dir), k)


def defect_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier x zone defect-rate grid in long form."""
    return segments.defect_heatmap(_segments(spark, tables_dir))


def defect_cluster_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of defect clustering."""
    return segments.defect_cluster_summary(_segments(spark, tables_dir))


def quality_cost_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment defect rate against redelivery cost, flagged at twice the average."""
    return segments.quality_cost_segments(_segments(spark, tables_dir))


# Selections
def selection_report(spark: SparkSession, tables_dir: str, carriers=selection.CARRIERS, zones=selection.ZONES) -> DataFrame:
    """All breakdowns for a choice of carriers and zones, against the selection's average."""
    return selection.selection_report(current(spark, tables_dir, selection.COLUMNS), carriers, zones)


# Network
def network_kpis(spark: SparkSession, tables_dir: str, carriers=None, zones=None) -> DataFrame:
    """Headline KPIs for a carrier and zone selection (default: all)."""
    keys = [k for k, chosen in (("carrier", carriers), ("zone", zones)) if chosen is not None]
    cur = current(spark, tables_dir, [*keys, "is_defect", "on_time", "total_cost", "redeliver_cost"])
    return network.network_kpis(filters.filter_network(cur, carriers, zones, keyed=True))


def otd_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time percentage per carrier against the 85% target."""
    return network.otd_by_carrier(current(spark, tables_dir, ["carrier", "on_time"]))


def defect_rate_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defect percentage per zone against the pooled rate."""
    return network.defect_rate_by_zone(current(spark, tables_dir, ["zone", "is_defect"]))


def defect_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defect percentage per hour with peak flags."""
    return network.defect_rate_by_hour(current(spark, tables_dir, ["hour", "is_defect"]))


def weekly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time and defect percentages per ISO week."""
    return network.weekly_trend(current(spark, tables_dir, ["date", "on_time", "is_defect"]))


def otd_by_carrier_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time percentage per carrier and ISO week."""
    return network.otd_by_carrier_week(current(spark, tables_dir, ["carrier", "date", "on_time"]))


def defect_type_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly defects per defect type with their share of the week."""
    return network.defect_type_trend(current(spark, tables_dir, ["date", "is_defect", "defect_type"]))


def defect_type_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of each defect type."""
    return network.defect_type_breakdown(current(spark, tables_dir, ["is_defect", "defect_type"]))


def daily_network_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network figures per delivery date."""
    cols = ["date", "is_defect", "on_time", "redeliver_cost", "total_cost"]
    return network.daily_network_kpis(current(spark, tables_dir, cols))


_SCORECARD = ["is_defect", "on_time", "redeliver_cost", "total_cost"]


def carrier_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per carrier with shares, rates, costs and rank."""
    return network.carrier_scorecard(current(spark, tables_dir, ["carrier", *_SCORECARD]))


def zone_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per zone with shares, rates, costs, carriers and rank."""
    return network.zone_scorecard(current(spark, tables_dir, ["zone", "carrier", *_SCORECARD]))


def defect_rate_by_delivery_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates and mean cost per delivery type."""
    cols = ["delivery_type", "is_defect", "on_time", "total_cost"]
    return network.defect_rate_by_delivery_type(current(spark, tables_dir, cols))


def defect_type_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix of defect types within each carrier's defects."""
    cols = ["carrier", "is_defect", "defect_type", "redeliver_cost"]
    return network.defect_type_by_carrier(current(spark, tables_dir, cols))


def hour_band_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defect rate per carrier and hour band with lift over the 'other' band."""
    return network.hour_band_rates(current(spark, tables_dir, ["carrier", "hour", "is_defect"]))


def executive_brief_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The figures behind the executive brief, in one row."""
    cols = ["carrier", "zone", "hour", "is_defect", "on_time", "total_cost", "redeliver_cost"]
    return network.executive_brief_facts(current(spark, tables_dir, cols))


# Cost
def cost_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, avoidable and mean redelivery cost."""
    return cost.cost_summary(current(spark, tables_dir, ["carrier", "zone", "redeliver_cost"]))


def redelivery_cost_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redelivery cost per carrier, flagging owners of the costliest segments."""
    return cost.redelivery_cost_by_carrier(current(spark, tables_dir, ["carrier", "zone", "redeliver_cost"]))


def segment_cost_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments by redelivery cost with running totals and shares."""
    return cost.segment_cost_pareto(current(spark, tables_dir, ["carrier", "zone", "redeliver_cost"]))


def cost_per_defect_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid redeliveries and their mean and largest cost per segment."""
    return cost.cost_per_defect_by_segment(current(spark, tables_dir, SEGMENT_COLUMNS))


def weekly_cost_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly total, redelivery and mean cost."""
    return cost.weekly_cost_trend(current(spark, tables_dir, ["date", "total_cost", "redeliver_cost"]))


# Trends and clusters
def segment_hour_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures per carrier, zone and hour."""
    return trends.segment_hour_stats(current(spark, tables_dir, [*SEGMENT_COLUMNS, "hour"]))


def segment_hour_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier, zone and hour cells at twice the pooled rate."""
    return trends.segment_hour_clusters(current(spark, tables_dir, ["carrier", "zone", "hour", "is_defect"]))


def carrier_zone_band_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defect rate per carrier, zone and hour band."""
    return trends.carrier_zone_band_rates(current(spark, tables_dir, ["carrier", "zone", "hour", "is_defect"]))


def weekly_segment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly figures per segment."""
    return trends.weekly_segment_trend(current(spark, tables_dir, ["date", *SEGMENT_COLUMNS]))


def rolling_7day_segment_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day figures per segment and date."""
    return trends.rolling_7day_segment_rate(current(spark, tables_dir, ["date", "carrier", "zone", "is_defect"]))


def weekly_segment_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment weeks significantly above the segment's own rate."""
    return trends.weekly_segment_anomalies(current(spark, tables_dir, ["date", "carrier", "zone", "is_defect"]))


def forecast_weekly_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next week's deliveries, defects and rate per segment."""
    return trends.forecast_weekly_defects(current(spark, tables_dir, ["date", "carrier", "zone", "is_defect"]))


# Approximate
def approx_redeliver_cost_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate redelivery-cost percentiles per carrier."""
    return approx.approx_redeliver_cost_percentiles(current(spark, tables_dir, ["carrier", "redeliver_cost"]))


def approx_distinct_deliveries_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports and approximate distinct deliveries per arrival day."""
    return approx.approx_distinct_deliveries_by_day(reports(spark, tables_dir))


def approx_heavy_defect_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The carrier, zone and hour cells with the most defects."""
    return approx.approx_heavy_defect_cells(current(spark, tables_dir, ["carrier", "zone", "hour", "is_defect"]))


# Experiments
def reallocation_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modelled before and after figures of reallocating each segment's carrier."""
    cols = ["carrier", "zone", "is_defect", "total_cost"]
    return experiments.reallocation_impact(current(spark, tables_dir, cols))


def experiment_plan(spark: SparkSession, tables_dir: str, carrier: str = "Carrier B", zone: str = "Zone 02") -> DataFrame:
    """The experiment planner for one segment."""
    cols = ["carrier", "zone", "is_defect", "total_cost"]
    return experiments.experiment_plan(current(spark, tables_dir, cols), carrier, zone)


def experiment_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weeks that each segment's A/B test must run to prove the expected effect."""
    return experiments.experiment_duration(current(spark, tables_dir, ["date", "carrier", "zone", "is_defect"]))


def find_defect_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The simplest combinations of attributes at twice the network's defect rate."""
    return clusters.find_defect_clusters(current(spark, tables_dir, [*clusters.ATTRIBUTES, "is_defect"]))


NOWCAST_AS_OF = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)


def nowcast_weekly_defects(spark: SparkSession, tables_dir: str, as_of: dt.datetime = NOWCAST_AS_OF) -> DataFrame:
    """Each week's deliveries and defects as known at ``as_of`` and as they will be."""
    return hindsight.nowcast_weekly_defects(reports(spark, tables_dir), as_of)


def backtest_reallocation_advice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The defects that each Monday's advice promised to avoid, and what four weeks bore out."""
    return hindsight.backtest_reallocation_advice(reports(spark, tables_dir))


def top_reallocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five worst segments with projected reductions and savings."""
    return experiments.top_reallocations(_segments(spark, tables_dir))


def reallocation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total projected saving and defect reduction of the top five."""
    return experiments.reallocation_summary(_segments(spark, tables_dir))


def reallocation_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best other carrier in the zone for each of the five worst segments."""
    return experiments.reallocation_targets(_segments(spark, tables_dir))


def network_reallocation_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The volumes per segment with which the network expects the fewest defects."""
    return reallocation.network_reallocation_plan(_segments(spark, tables_dir))


def matched_reallocation_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment, the defects to expect had other carriers made the same deliveries."""
    return reallocation.matched_reallocation_effect(current(spark, tables_dir, ["carrier", "zone", "hour", "delivery_type", "is_defect"]))


def defect_rate_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each week's change in the defect rate, by segment and by volume or own rate."""
    return reallocation.defect_rate_drivers(current(spark, tables_dir, ["date", "carrier", "zone", "is_defect"]))


def defect_reporting_maturity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each week's defects were known so many days after delivery."""
    return settlement.defect_reporting_maturity(reports(spark, tables_dir))


def _split(spark: SparkSession, tables_dir: str, carry=()) -> DataFrame:
    # Finding where the control arms end reads the deliveries more than once.
    cur = current(spark, tables_dir, ["carrier", "zone", "is_defect", *carry])
    return experiments.ab_split(stored(cur, run_folder(spark, "ab_split")), carry=carry)


def ab_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Control and treatment arms, half of every segment."""
    return _split(spark, tables_dir)


def ab_readout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and defect percentage per segment and arm."""
    return experiments.ab_readout(_split(spark, tables_dir))


def ab_readout_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and defect percentage per segment, arm and ISO week."""
    return experiments.ab_readout_by_week(_split(spark, tables_dir, ["date"]))


# Risk
def score_defect_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery's defect probability from the published lookups."""
    cur = current(spark, tables_dir, ["carrier", "zone", "hour"])
    scored = risk.score_defect_risk(cur, carrier_rates(spark, tables_dir), zone_multipliers(spark, tables_dir))
    return scored.select("delivery_id", "carrier", "zone", "hour", "base_rate", "multiplier", "p_defect")


def risk_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted against observed defects per segment."""
    cur = current(spark, tables_dir, ["carrier", "zone", "hour", "is_defect"])
    return risk.risk_calibration(
        risk.score_defect_risk(cur, carrier_rates(spark, tables_dir), zone_multipliers(spark, tables_dir))
    )


def lookup_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys without a published lookup and lookup rows no delivery uses."""
    return risk.lookup_coverage(
        current(spark, tables_dir, ["carrier", "zone"]), carrier_rates(spark, tables_dir), zone_multipliers(spark, tables_dir)
    )


def fit_risk_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit multiplicative carrier, zone and hour-band factors."""
    return risk.fit_risk_factors(current(spark, tables_dir, ["carrier", "zone", "hour", "is_defect"]))


# Feed quality
def validate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each feed rule."""
    return quality.validate_deliveries(reports(spark, tables_dir))


def quarantine_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows failing load validation, with their reason."""
    return quality.quarantine_deliveries(current(spark, tables_dir))


def apply_outcome_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery outcomes from raw device reports by the network's rules."""
    return quality.apply_outcome_rules(raw_outcomes(spark, tables_dir))


def outcome_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw device outcomes against the delivery table."""
    return quality.outcome_reconciliation(raw_outcomes(spark, tables_dir), reports(spark, tables_dir))


def key_variants_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw spellings per key form of each text column."""
    return quality.key_variants_audit(reports(spark, tables_dir))


def duplicate_versions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries reported more than once."""
    return quality.duplicate_versions_report(reports(spark, tables_dir))


def version_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How later versions change deliveries."""
    return quality.version_change_summary(reports(spark, tables_dir))


def late_arrivals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late reports per delivery date."""
    return quality.late_arrivals_report(reports(spark, tables_dir))


def with_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO year and week of every stored row, with a stored-week check."""
    return quality.with_calendar(reports(spark, tables_dir)).select(
        "delivery_id", "date", "week", "updated_at", "iso_year", "iso_week", "week_ok"
    )


# Selections
def filter_network(
    spark: SparkSession, tables_dir: str, carriers=("Carrier D", "carrier i ", "CARRIER F"), zones=None
) -> DataFrame:
    """Stored rows of the chosen carriers and zones, as stored."""
    return filters.filter_network(reports(spark, tables_dir), None if carriers is None else list(carriers), zones)


def filter_segment(spark: SparkSession, tables_dir: str, carrier: str = "Carrier B", zone: str = "Zone 02") -> DataFrame:
    """Current deliveries of one segment, spelled as stored."""
    cur = current(spark, tables_dir, keyed=())
    from parcelscope.schema import REPORT_COLUMNS

    return filters.filter_segment(cur, carrier, zone).select(*REPORT_COLUMNS)


def read_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed 13-column fact table, every stored row."""
    from parcelscope.sources.tables import read_deliveries as read, table_path

    return read(spark, table_path(tables_dir, "deliveries"))


MODEL_CUTOFF = dt.date(2026, 1, 12)
