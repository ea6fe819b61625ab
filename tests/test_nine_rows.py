"""Hand-checked figures on the nine-row table."""

import math

import pytest
from pyspark.sql import functions as F

from parcelscope.operators import cost, experiments, network, risk, segments
from parcelscope.operators.current import current_deliveries
from parcelscope.plans.sql import high_defect_screen
from tests.fixture import lookups, nine_row_reports


@pytest.fixture
def cur(spark):
    return current_deliveries(nine_row_reports(spark))


@pytest.fixture
def seg(cur):
    return segments.segment_stats(cur)


def _by_segment(df, col):
    return {(r.carrier, r.zone): r[col] for r in df.collect()}


def test_network_kpis_round_half_even(cur):
    r = network.network_kpis(cur).first()
    assert (r.total_deliveries, r.otd_pct, r.defect_rate_pct, r.avg_cost) == (9, 66.7, 22.2, 15.39)
    assert r.total_redeliver_cost == 80.0  # 80.5 rounds to even


def test_network_kpis_empty_selection(cur):
    r = network.network_kpis(cur.where(F.lit(False))).first()
    assert r.total_deliveries == 0 and r.total_redeliver_cost == 0.0
    assert r.otd_pct is None and r.defect_rate_pct is None and r.avg_cost is None


def test_segment_rates_and_ratios(seg):
    rates = _by_segment(seg, "defect_rate")
    assert rates[("carrier a", "zone 1")] == 0.0
    assert math.isclose(rates[("carrier a", "zone 2")], 100 / 3)
    assert rates[("carrier d", "zone 2")] == 100.0
    ratios = segments.segment_ratio_to_avg(seg)
    assert math.isclose(ratios.first().net_avg, 400 / 9)
    assert _by_segment(ratios, "ratio_to_avg") == {
        ("carrier a", "zone 1"): 0.0, ("carrier a", "zone 2"): 0.75, ("carrier d", "zone 2"): 2.25,
    }


def test_high_defect_screen_uses_pooled_rate(cur):
    rows = high_defect_screen(cur).collect()
    assert [(r.carrier, r.zone, r.defect_rate_pct) for r in rows] == [("carrier d", "zone 2", 100.0)]


def test_weekly_trend_crosses_iso_year(cur):
    rows = [(r.iso_year, r.week, r.deliveries) for r in network.weekly_trend(cur).collect()]
    assert rows == [(2024, 52, 3), (2025, 1, 4), (2025, 2, 2)]


def test_heatmap_missing_cell_is_zero(seg):
    cells = {(r.carrier, r.zone): (r.defect_rate, r.has_rows) for r in segments.defect_heatmap(seg).collect()}
    assert len(cells) == 4
    assert cells[("carrier d", "zone 1")] == (0.0, False)


def test_cluster_summary_top_k_is_not_threshold(seg):
    r = segments.defect_cluster_summary(seg).first()
    assert (r.top_segment_count, r.segments_over_threshold, r.max_ratio) == (3, 1, 2.25)


def test_top_cost_tie_goes_to_carrier_order(seg):
    rows = segments.top_cost_segments(seg, k=1).collect()
    assert [(r.carrier, r.zone, r.redeliver_cost) for r in rows] == [("carrier a", "zone 2", 40)]


def test_score_hour_edges_and_clip(spark, cur):
    rates, mults = lookups(spark)
    p = {r.delivery_id: r.p_defect for r in risk.score_defect_risk(cur, rates, mults).collect()}
    assert math.isclose(p[1], 0.0132) and math.isclose(p[2], 0.0132)
    assert all(math.isclose(p[i], 0.0088) for i in (3, 4, 5))
    assert math.isclose(p[6], 0.04256)
    assert p[9] == 0.60


def test_unknown_lookup_key_scores_null(spark):
    extra = [(10, None, None, 12, "Zone 9", "Carrier Z", "Food", 0, None, 1, 5.0, 0.0, 5.0,
              __import__("datetime").datetime(2025, 2, 1))]
    rates, mults = lookups(spark)
    cur = current_deliveries(nine_row_reports(spark, extra))
    p = {r.delivery_id: r.p_defect for r in risk.score_defect_risk(cur, rates, mults).collect()}
    assert p[10] is None and len(p) == 10


def test_reallocation_saving_is_fourteen_percent(cur):
    rows = {(r.carrier, r.zone): r for r in experiments.reallocation_impact(cur).collect()}
    assert rows[("carrier a", "zone 1")].cost_saving is None
    assert math.isclose(rows[("carrier a", "zone 2")].cost_saving, 8.295)
    assert math.isclose(rows[("carrier d", "zone 2")].cost_saving, 6.895)
    for r in rows.values():
        if r.pre_defect_pct:
            assert math.isclose(r.cost_saving, 0.14 * r.pre_cost * r.deliveries)


def test_ab_split_sizes_round_half_even(cur):
    split = experiments.ab_split(cur)
    control = {(r.carrier, r.zone): r.n for r in split.where("arm = 'control'").groupBy("carrier", "zone").agg(
        F.count("*").alias("n")).collect()}
    assert control.get(("carrier a", "zone 1")) == 2
    assert control.get(("carrier a", "zone 2")) == 2
    assert control.get(("carrier d", "zone 2")) is None
    assert split.count() == 9


def test_top_reallocations_round_per_row(seg):
    rows = {(r.carrier, r.zone): r for r in experiments.top_reallocations(seg).collect()}
    assert [rows[k].projected_reduction for k in sorted(rows)] == [0.0, 12.7, 38.0]
    assert [rows[k].projected_saving for k in sorted(rows)] == [0, 15, 15]


def test_reallocation_summary_sums_rounded_values(seg):
    r = experiments.reallocation_summary(seg).first()
    assert r.total_saving == 30
    assert math.isclose(r.defects_avoided, 0.761)
    assert math.isclose(r.pct_reduction, 38.05)


def test_cost_summary_skips_zero_cost_defects(spark):
    extra = [(11, __import__("datetime").date(2025, 1, 7), 2, 12, "Zone 2", "Carrier D", "Food", 1, "delay", 0,
              5.0, 0.0, 5.0, __import__("datetime").datetime(2025, 2, 1))]
    cur = current_deliveries(nine_row_reports(spark, extra))
    r = cost.cost_summary(cur).first()
    assert r.avg_redeliver_cost == 40.25 and r.total_redeliver_cost == 80.0


def test_later_version_replaces_earlier(spark):
    import datetime as dt

    later = (6, dt.date(2024, 12, 28), 52, 19, "Zone 2", "Carrier A", "Food", 0, None, 1, 5.0, 0.0, 5.0,
             dt.datetime(2025, 2, 2))
    copy = (1, dt.date(2024, 12, 27), 52, 11, "Zone 1", "Carrier A", "Food", 0, None, 1, 5.0, 0.0, 5.0,
            dt.datetime(2025, 2, 1, 12, 0, 0))
    cur = current_deliveries(nine_row_reports(spark, [later, copy]))
    r = network.network_kpis(cur).first()
    assert r.total_deliveries == 9 and r.defect_rate_pct == 11.1
