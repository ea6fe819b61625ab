"""Forecasts, factors and stored tables on feeds small enough to know the answer."""

import datetime as dt

import pytest

from parcelscope.operators import risk, trends

COLUMNS = "date date, carrier string, zone string, hour int, is_defect int, updated_at timestamp"


def _week(start, defects, carrier="carrier a", zone="zone 01", rows=20):
    # Made-up deliveries of one week.
    return [(start, carrier, zone, 12, int(i < defects), dt.datetime.combine(start, dt.time(20))) for i in range(rows)]


def test_steady_weeks_forecast_themselves(spark):
    weeks = [dt.date(2025, 11, 3) + dt.timedelta(days=7 * i) for i in range(4)]
    rows = [r for week in weeks[:3] for r in _week(week, 10)]
    stray = [(dt.date(2035, 1, 1), "carrier a", "zone 01", 12, 1, dt.datetime(2025, 11, 17, 9))]
    got = trends.forecast_weekly_defects(spark.createDataFrame(rows + stray, COLUMNS)).collect()
    assert [(r.week_start, r.forecast_deliveries, r.forecast_defects) for r in got] == [(weeks[3], pytest.approx(20), pytest.approx(10))]
    # The held-out fourth week is as the three before.
    assert sum(r[4] for r in _week(weeks[3], 10)) == pytest.approx(got[0].forecast_defects)


@pytest.mark.parametrize(("defects", "factors"), [
    ([("carrier a", 0), ("carrier b", 0)], {"carrier a": 0.0, "carrier b": 0.0}),
    ([("carrier a", 5)], {"carrier a": 0.25}),
    ([("carrier a", 5), ("carrier b", 0)], {"carrier a": 0.25, "carrier b": 0.0}),
    ([("carrier a", 5), ("carrier b", 10)], {"carrier a": 0.25, "carrier b": 0.5}),
])
def test_factors_with_few_defects(spark, defects, factors):
    rows = [r for carrier, n in defects for r in _week(dt.date(2025, 11, 3), n, carrier)]
    got = risk.fit_risk_factors(spark.createDataFrame(rows, COLUMNS)).where("kind = 'carrier'").collect()
    assert {r.key: r.factor for r in got} == pytest.approx(factors)
