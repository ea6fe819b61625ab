"""The network plan, peers and weekly drivers on small tables made up for the tests."""

import itertools
import os

import numpy as np
import pytest

from parcelscope.operators import reallocation, segments
from parcelscope.plans import reports
from parcelscope.plans.inputs import current


def plans(volume):
    """Every table of whole numbers with the row and column sums of ``volume``."""
    rows, columns = volume.sum(axis=1), volume.sum(axis=0)

    def fill(i, left):
        if i == len(rows):
            if not any(left):
                yield []
            return
        for row in itertools.product(*(range(min(rows[i], n) + 1) for n in left)):
            if sum(row) == rows[i]:
                for rest in fill(i + 1, [n - r for n, r in zip(left, row)]):
                    yield [row, *rest]

    return (np.array(p) for p in fill(0, list(columns)))


def test_cheapest_flow_matches_trying_every_plan():
    rng = np.random.default_rng(1)
    for _ in range(60):
        volume = rng.integers(0, 4, (3, 3))
        cost = rng.choice([0.0, 0.1, 0.25, 0.5], (3, 3)) + rng.random((3, 3)) * rng.integers(0, 2)
        cost[(volume == 0) & (rng.random((3, 3)) < 0.5)] = np.inf  # forbidden pairs carry nothing now
        flow = reallocation.cheapest_flow(cost, volume.sum(axis=1), volume.sum(axis=0))
        assert (flow.sum(axis=1) == volume.sum(axis=1)).all() and (flow.sum(axis=0) == volume.sum(axis=0)).all()
        price = np.where(np.isinf(cost), 1e6, cost)
        assert abs((flow * price).sum() - min((p * price).sum() for p in plans(volume))) < 1e-9


def test_impossible_totals_are_refused():
    with pytest.raises(ValueError):
        reallocation.cheapest_flow(np.array([[np.inf, 1.0], [np.inf, 1.0]]), np.array([1, 1]), np.array([1, 1]))


def test_plan_of_real_tables_cannot_be_bettered(spark, data_root):
    """No cycle of moves lowers the expected defects, so the plan is the cheapest of all."""
    for sf in ("sf0.01", "odd"):
        folder = os.path.join(data_root, sf)
        seg = segments.segment_stats(current(spark, folder, ["carrier", "zone", "is_defect", "redeliver_cost"])).toPandas()
        seg = seg.dropna(subset=["carrier", "zone"]).query("deliveries >= 30")
        plan = reports.network_reallocation_plan(spark, folder).toPandas()
        assert len(plan) == len(seg) and set(zip(plan.carrier, plan.zone)) == set(zip(seg.carrier, seg.zone))
        for side in ("carrier", "zone"):
            totals = plan.groupby(side)[["planned", "deliveries"]].sum()
            assert (totals.planned == totals.deliveries).all() and (plan.planned >= 0).all()
        assert (plan.planned * plan.defect_rate).sum() <= (plan.deliveries * plan.defect_rate).sum() + 1e-6
        names = {n: i for i, n in enumerate([*plan.carrier.unique(), *plan.zone.unique()])}
        way = np.full((len(names), len(names)), np.inf)
        for r in plan.itertuples():
            way[names[r.carrier], names[r.zone]] = r.defect_rate
            if r.planned:
                way[names[r.zone], names[r.carrier]] = -r.defect_rate
        for k in range(len(names)):
            way = np.minimum(way, way[:, k : k + 1] + way[k : k + 1, :])
        assert way.diagonal().min(initial=0) > -1e-6


def test_no_open_segments(spark):
    seg = spark.createDataFrame([("a", "z", 5, 0.0), (None, "z", 50, 0.0)], "carrier string, zone string, deliveries long, defect_rate double")
    assert reallocation.network_reallocation_plan(seg).count() == 0


ALIKE = "carrier string, zone string, hour int, delivery_type string, is_defect int"


def test_matched_effect_by_hand(spark):
    rows = [("a", "z", 9, None, 1), ("a", "z", 9, None, 0), ("b", "z", 9, None, 1), ("b", "z", 9, None, 0), ("c", "z", 9, None, 0), ("c", "z", 9, None, 0),
            ("a", "z", None, "food", 1), ("a", "y", 9, None, 0), (None, "z", 9, None, 1)]
    got = {(r.carrier, r.zone): tuple(r)[2:] for r in reallocation.matched_reallocation_effect(spark.createDataFrame(rows, ALIKE)).collect()}
    assert got == {
        ("a", "z"): (3, 2, 1, 0.5, 50.0, True),  # two deliveries against one defect in four
        ("b", "z"): (2, 2, 1, 0.5, 50.0, True),
        ("c", "z"): (2, 2, 0, 1.0, None, None),
        ("a", "y"): (1, 0, 0, 0.0, None, None),
    }


def test_drivers_add_up_to_the_change(spark, sf001):
    drivers = reports.defect_rate_drivers(spark, sf001).toPandas()
    weekly = current(spark, sf001, ["date", "is_defect"]).toPandas().dropna(subset=["date"])
    calendar = weekly.date.apply(lambda d: d.isocalendar()[:2])
    rate = weekly.groupby(calendar).is_defect.mean() * 100
    change = dict(zip(rate.index[1:], np.diff(rate)))  # the weeks of the table follow each other
    sums = drivers.groupby(["iso_year", "week"])[["rate_effect", "mix_effect"]].sum().sum(axis=1)
    assert set(sums.index) == set(change)
    for week, total in sums.items():
        assert abs(total - change[week]) < 1e-9
