"""The dashboard refresh end to end on a small tables folder built by the test."""

import os
import time

from parcelscope.operators import experiments
from parcelscope.plans.dashboard import dashboard_refresh
from tests.fixture import lookups, nine_row_reports


def test_dashboard_writes_every_result_set(spark, scratch_dir):
    tables = os.path.join(scratch_dir, "tables")
    nine_row_reports(spark).write.parquet(os.path.join(tables, "deliveries.parquet"))
    rates, mults = lookups(spark)
    rates.write.parquet(os.path.join(tables, "carrier_rates.parquet"))
    mults.write.parquet(os.path.join(tables, "zone_multipliers.parquet"))
    out = os.path.join(scratch_dir, "dashboard")
    written = {r.result_set: r.rows for r in dashboard_refresh(spark, tables, carriers=["carrier a"], out=out).collect()}
    assert len(written) == 21
    assert written["network_kpis"] == 1
    assert written["otd_by_carrier"] == 1
    # The SQL screen always reads the whole network, whatever the selection.
    screen = spark.read.parquet(os.path.join(out, "high_defect_screen")).collect()
    assert [(r.carrier, r.zone) for r in screen] == [("carrier d", "zone 2")]
    kpis = spark.read.parquet(os.path.join(out, "network_kpis")).first()
    assert kpis.total_deliveries == 8


def test_the_split_holds_up_no_other_result_set(spark, scratch_dir, monkeypatch):
    tables, out = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "dashboard")
    nine_row_reports(spark).write.parquet(os.path.join(tables, "deliveries.parquet"))
    for name, lookup in zip(("carrier_rates", "zone_multipliers"), lookups(spark)):
        lookup.write.parquet(os.path.join(tables, f"{name}.parquet"))
    split, waited = experiments.ab_split, []

    def late_split(current):
        written, end = os.path.join(out, "network_kpis", "_SUCCESS"), time.time() + 60
        while not os.path.exists(written) and time.time() < end:
            time.sleep(0.1)
        waited.append(os.path.exists(written))
        return split(current)

    monkeypatch.setattr(experiments, "ab_split", late_split)
    assert dashboard_refresh(spark, tables, out=out).count() == 21
    assert waited == [True]
