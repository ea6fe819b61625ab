"""Queries without expected-result SQL, checked against brute force or held-out data."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from parcelscope.plans import outputs, reports


@pytest.fixture(scope="module")
def current_pdf(spark, sf001):
    from parcelscope.plans.inputs import current

    cols = ["date", "hour", "carrier", "zone", "is_defect", "redeliver_cost"]
    return current(spark, sf001, cols).toPandas()


def test_percentiles_within_rank_error(spark, sf001, current_pdf):
    got = reports.approx_redeliver_cost_percentiles(spark, sf001).toPandas()
    paid = current_pdf[current_pdf.redeliver_cost > 0]
    assert len(got) == paid.carrier.nunique(dropna=False)
    for r in got.itertuples():
        values = np.sort(paid[paid.carrier.isna() if r.carrier is None else paid.carrier == r.carrier].redeliver_cost.values)
        n = len(values)
        assert r.n == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = np.nonzero(values == v)[0] + 1
            assert len(positions) and min(abs(positions - q * n)) <= 0.01 * n + 1


def test_distinct_deliveries_within_five_percent(spark, sf001):
    from parcelscope.plans.inputs import reports as read_reports

    raw = read_reports(spark, sf001).toPandas()
    raw["day"] = pd.to_datetime(raw.updated_at).dt.date
    exact = raw.groupby("day").agg(reports=("delivery_id", "size"), distinct=("delivery_id", "nunique"))
    got = reports.approx_distinct_deliveries_by_day(spark, sf001).toPandas().set_index("day")
    assert set(got.index) == set(exact.index)
    for day, r in got.iterrows():
        assert r.reports == exact.loc[day, "reports"]
        assert abs(r.approx_deliveries - exact.loc[day, "distinct"]) <= 0.05 * exact.loc[day, "distinct"]
        assert r.approx_deliveries <= 1.05 * r.reports


def test_heavy_cells_meet_error_bounds(spark, sf001, current_pdf):
    got = reports.approx_heavy_defect_cells(spark, sf001).toPandas()
    defects = current_pdf[current_pdf.is_defect == 1]
    exact = defects.groupby(["carrier", "zone", "hour"], dropna=False).size().sort_values(ascending=False)
    d, eps, k = len(defects), 0.001, 20
    t = exact.iloc[k - 1] if len(exact) >= k else 0
    assert len(got) <= k
    returned = {(r.carrier, r.zone, None if pd.isna(r.hour) else int(r.hour)): r.est_defects for r in got.itertuples()}
    lookup = {(c, z, None if pd.isna(h) else int(h)): n for (c, z, h), n in exact.items()}
    for cell, est in returned.items():
        assert lookup[cell] >= t - eps * d and abs(est - lookup[cell]) <= eps * d
    for cell, n in lookup.items():
        if n > t + eps * d:
            assert cell in returned


def test_risk_factors_match_margins(spark, sf001, current_pdf):
    got = reports.fit_risk_factors(spark, sf001).toPandas()
    rows = current_pdf.dropna(subset=["carrier", "zone"])
    rows = rows[rows.hour.between(0, 23)].copy()
    rows["band"] = np.where(rows.hour.between(11, 14), "midday", np.where(rows.hour.between(19, 23), "evening", "other"))
    f = {(r.kind, r.key): r.factor for r in got.itertuples()}
    expected = np.array([f[("carrier", c)] * f[("zone", z)] * f[("band", b)]
                         for c, z, b in zip(rows.carrier, rows.zone, rows.band)])
    for kind in ("carrier", "zone", "band"):
        observed = rows.groupby(kind).is_defect.sum()
        fitted = pd.Series(expected, index=rows.index).groupby(rows[kind]).sum()
        for key in observed.index:
            assert math.isclose(fitted[key], observed[key], rel_tol=1e-8, abs_tol=1e-9), (kind, key)
    for kind in ("zone", "band"):
        weights = rows.groupby(kind).size()
        mean = sum(f[(kind, k)] * n for k, n in weights.items()) / weights.sum()
        assert math.isclose(mean, 1.0, rel_tol=1e-9)
    assert all(got.factor >= 0)


def test_defect_model_ranks_and_calibrates_held_out_rows(spark, sf001, scratch_dir):
    scored = outputs.defect_risk_model_job(spark, sf001, os.path.join(scratch_dir, "model")).toPandas()
    assert scored.p_defect.between(0, 1).all()
    y, p = scored.is_defect.values, scored.p_defect.values
    ranks = pd.Series(p).rank().values
    pos = y == 1
    auc = (ranks[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())
    assert auc >= 0.70
    assert abs(p.mean() - y.mean()) <= 0.15 * y.mean()
    assert os.path.isdir(os.path.join(scratch_dir, "model", "stages"))


def test_forecast_matches_weighted_history(spark, sf001, current_pdf):
    got = reports.forecast_weekly_defects(spark, sf001).toPandas()
    rows = current_pdf.dropna(subset=["date", "carrier", "zone"]).copy()
    rows["week_start"] = pd.to_datetime(rows.date) - pd.to_timedelta(pd.to_datetime(rows.date).dt.weekday, unit="D")
    last = rows.week_start.max()
    weekly = rows.groupby(["carrier", "zone", "week_start"]).is_defect.agg(["size", "sum"]).reset_index()
    weekly["age"] = ((last - weekly.week_start).dt.days // 7).astype(int)
    weekly = weekly[weekly.age < 8]
    norm = sum(0.5 ** a for a in range(8))
    weekly["w"] = 0.5 ** weekly.age
    expected = weekly.assign(fd=weekly.w * weekly["sum"] / norm).groupby(["carrier", "zone"]).fd.sum()
    assert len(got) == len(expected)
    for r in got.itertuples():
        assert math.isclose(r.forecast_defects, expected[(r.carrier, r.zone)], rel_tol=1e-9, abs_tol=1e-12)
        assert r.week_start == (last + pd.Timedelta(days=7)).date()


def test_ab_split_exact_and_repeatable(spark, sf001):
    split = reports.ab_split(spark, sf001)
    pdf = split.toPandas()
    sizes = pdf.groupby(["carrier", "zone"], dropna=False).arm.agg(n="size", c=lambda a: (a == "control").sum())
    assert (np.rint(sizes.n * 0.5) == sizes.c).all()
    assert not pdf.delivery_id.duplicated().any()
    again = reports.ab_split(spark, sf001).repartition(5).toPandas()
    merged = pdf.merge(again, on="delivery_id")
    assert len(merged) == len(pdf) and (merged.arm_x == merged.arm_y).all()
    readout = reports.ab_readout(spark, sf001).toPandas()
    assert readout.n.sum() == len(pdf)


def test_weekly_readout_adds_up_to_the_readout(spark, sf001):
    weekly = reports.ab_readout_by_week(spark, sf001).toPandas()
    overall = reports.ab_readout(spark, sf001).toPandas()
    keys = ["carrier", "zone", "arm"]
    sums = weekly.groupby(keys, dropna=False).agg(n=("n", "sum"), defects=("defects", "sum")).reset_index()
    merged = sums.merge(overall, on=keys, how="outer", suffixes=("_w", ""))
    assert len(merged) == len(overall) and (merged.n_w == merged.n).all()
    scale = np.where(merged.arm == "treatment", 0.6, 1.0)
    assert np.allclose(merged.defects / merged.n * 100 * scale, merged.defect_pct)
