"""Settling deliveries and the maturity of reports, on rows made up for the tests."""

import datetime as dt
import random
from collections import defaultdict

from parcelscope.operators.settlement import LAGS, defect_reporting_maturity
from parcelscope.plans import outputs
from parcelscope.schema import RAW_OUTCOME_SCHEMA, REPORT_SCHEMA

NOON = dt.datetime(2026, 1, 5, 12, tzinfo=dt.timezone.utc)


def report(delivery, at=NOON, date=NOON.date(), defect=0):
    return (delivery, date, 2, 9, "Zone 1", "CARRIER  A", "Food", defect, " Delay " if defect else None, 1 - defect, 5.0, 2.0 * defect, 5.0 + 2.0 * defect, at)


def test_later_report_wins(spark, scratch_dir):
    hour = dt.timedelta(hours=1)
    reports = [report(1), report(2), report(3), report(4, defect=1), report(4, NOON - hour), report(5), report(1)]
    outcomes = [
        (1, True, "Mis-Sort", True, 4.125, 1.0, NOON + hour),  # later: a defect, never on time
        (2, True, "delay", False, 9.0, 9.0, NOON),  # equal is not later
        (3, True, "delay", False, 9.0, 9.0, NOON + hour), (3, False, "delay", False, None, 9.0, NOON + 2 * hour),  # the last says clean
        (4, False, None, True, 9.0, 0.0, NOON - hour),  # earlier than the current row
        (9, True, None, False, 1.0, 2.0, NOON), (9, True, None, False, 1.0, 2.0, NOON),  # no such delivery
    ]
    frames = spark.createDataFrame(reports, REPORT_SCHEMA), spark.createDataFrame(outcomes, RAW_OUTCOME_SCHEMA)
    settled = {r["delivery_id"]: tuple(r)[4:] for r in outputs.settle_deliveries(spark, *frames, scratch_dir).collect()}
    assert settled == {
        1: (1, "mis-sort", 0, 4.12, 1.0, 5.12, True),
        2: (0, None, 1, 5.0, 0.0, 5.0, False),
        3: (0, None, 0, None, 0.0, None, True),
        4: (1, "delay", 0, 5.0, 2.0, 7.0, False),
        5: (0, None, 1, 5.0, 0.0, 5.0, False),
    }
    orphans = spark.read.parquet(f"{scratch_dir}/orphans").collect()
    assert [(r["delivery_id"], r["is_defect"], r["total_cost"]) for r in orphans] == [(9, 1, 3.0)]


def plain_maturity(rows):
    versions = defaultdict(set)
    for r in rows:
        versions[r[0]].add((r[13], r[1], r[7]))
    latest = max(r[13] for r in rows)
    weeks = defaultdict(list)
    for known in versions.values():
        _, date, _ = max(known)
        if date:
            weeks[date - dt.timedelta(date.weekday())].append((date, known))
    midnight = lambda day: dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    for monday, deliveries in weeks.items():
        now = sum(max(known)[2] for _, known in deliveries)
        for lag in LAGS:
            if midnight(monday + dt.timedelta(7 + lag)) <= latest:
                seen = [[v for v in known if v[0] < midnight(date + dt.timedelta(1 + lag))] for date, known in deliveries]
                defects = sum(max(s)[2] for s in seen if s)
                yield (*monday.isocalendar()[:2], lag, sum(map(bool, seen)), defects, now, defects / now if now else None)


def test_maturity_matches_trying_every_version(spark):
    rng = random.Random(7)
    rows = []
    for delivery in range(400):
        day = dt.date(2025, 12, 20) + dt.timedelta(rng.randint(0, 40))
        for _ in range(rng.randint(1, 4)):
            at = dt.datetime.combine(day, dt.time(), dt.timezone.utc) + dt.timedelta(hours=rng.choice([5, 24, 24, 30, 72, 24 * 8, 24 * 30]), microseconds=rng.randint(-1, 1))
            moved = None if rng.random() < 0.05 else day + dt.timedelta(rng.choice([0, 0, 0, 1]))
            rows.append(report(delivery, at, moved, rng.randint(0, 1)))
    rows = list({(r[0], r[13]): r for r in rows}.values())  # one version per time
    found = defect_reporting_maturity(spark.createDataFrame([*rows, *rows[:50]], REPORT_SCHEMA))
    assert sorted(map(tuple, found.collect())) == sorted(plain_maturity(rows))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [delivery_id") == 1 and "Join" not in plan
