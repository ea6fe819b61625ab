"""The history of reports, weeks completed early and experiment lengths, on rows made up for the tests."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from parcelscope.functions.calendar import iso_week, iso_year
from parcelscope.operators import clusters, experiments, hindsight
from parcelscope.operators.current import current_deliveries
from parcelscope.plans import reports
from parcelscope.schema import REPORT_SCHEMA

NOON = dt.datetime(2026, 1, 5, 12, tzinfo=dt.timezone.utc)


def report(delivery, hours=0, carrier="Carrier A", defect=0, date=NOON.date(), hour=9, zone="Zone 1", kind="Food"):
    costs = (5.0, 2.0 * defect, 5.0 + 2.0 * defect)
    return (delivery, date, 2, hour, zone, carrier, kind, defect, "delay" if defect else None, 1 - defect, *costs, NOON + dt.timedelta(hours=hours))


def written(spark, folder, *batches):
    paths = [f"{folder}/batch-{i}" for i in range(len(batches))]
    for rows, path in zip(batches, paths):
        spark.createDataFrame(rows, REPORT_SCHEMA).write.parquet(path)
    return paths


def test_recent_weeks_are_completed(spark, data_root):
    for sf in ("sf0.01", "odd"):
        folder = os.path.join(data_root, sf)
        final = reports.current(spark, folder, ["date", "is_defect"]).where("date IS NOT NULL")
        final = final.groupBy(iso_year("date").alias("y"), iso_week("date").alias("w")).agg(F.count("*").alias("n"), F.sum("is_defect").alias("d"))
        wanted = {(r["y"], r["w"]): (r["n"], r["d"]) for r in final.collect()}
        for as_of in (dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc), dt.datetime(2025, 12, 29, tzinfo=dt.timezone.utc)):
            found = hindsight.nowcast_weekly_defects(reports.reports(spark, folder), as_of).collect()
            assert len(found) > 10
            for r in found:
                deliveries, defects = wanted[r["iso_year"], r["week"]]
                assert abs(r["expected_deliveries"] - deliveries) <= 0.02 * deliveries + 10
                assert abs(r["expected_defects"] - defects) <= 0.05 * defects + 10


def test_nowcast_grows_only_what_is_young(spark):
    """Half of each date's reports come the next day, so the last date doubles."""
    days = [NOON.date() + dt.timedelta(i) for i in range(5)]
    rows = [report(10 * i + j, 24 * (i + j % 2), date=day, defect=int(j < 2)) for i, day in enumerate(days) for j in range(4)]
    found = hindsight.nowcast_weekly_defects(spark.createDataFrame(rows, REPORT_SCHEMA), dt.datetime(2026, 1, 10, tzinfo=dt.timezone.utc)).first()
    assert (found["known_deliveries"], found["known_defects"]) == (18, 9)
    assert abs(found["expected_deliveries"] - 20) < 1e-9 and abs(found["expected_defects"] - 10) < 1e-9


def test_experiment_length_by_hand(spark):
    rows = [report(i, defect=int(i < 20), date=NOON.date() + dt.timedelta(i % 14)) for i in range(100)] + [report(200, carrier="Carrier B")]
    found = {r["carrier"]: r for r in experiments.experiment_duration(current_deliveries(spark.createDataFrame(rows, REPORT_SCHEMA))).collect()}
    a, b = found["carrier a"], found["carrier b"]
    # 7.84 * (0.2 * 0.8 + 0.12 * 0.88) / 0.08 ** 2, and 50 deliveries a week
    assert a["weekly_deliveries"] == 50 and abs(a["needed_per_arm"] - 325.36) < 1e-6 and abs(a["weeks_needed"] - 13.0144) < 1e-6
    assert (b["deliveries"], b["needed_per_arm"], b["weeks_needed"]) == (1, None, None)


def test_clusters_name_the_fewest_attributes(spark):
    """Carrier B fails everywhere; Carrier A only at 20 o'clock in Zone 2."""
    rows, number = [], 0
    for carrier, zone, hour in [(c, z, h) for c in ("Carrier A", "Carrier B", "Carrier C") for z in ("Zone 1", "Zone 2", None) for h in (9, 20)]:
        bad = carrier == "Carrier B" or (carrier, zone, hour) == ("Carrier A", "Zone 2", 20)
        copies = 10 if carrier == "Carrier B" else 40
        for _ in range(copies):
            rows.append(report(number, carrier=carrier, zone=zone, hour=hour, defect=int(bad)))
            number += 1
    found = clusters.find_defect_clusters(current_deliveries(spark.createDataFrame(rows, REPORT_SCHEMA)), factor=3.1, min_deliveries=40)
    assert {(r["carrier"], r["zone"], r["hour"], r["delivery_type"], r["deliveries"]) for r in found.collect()} == {
        ("carrier a", "zone 2", 20, None, 40), ("carrier b", None, None, None, 60),
    }
