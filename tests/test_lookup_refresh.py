"""Refreshing the published risk lookups from observed defects."""

import math
import os

import pytest

from parcelscope.plans import inputs, outputs

ROWS = "carrier string, zone string, hour int, is_defect int"


def deliveries(spark, rates):
    """Deliveries, made up for the test, that have exactly the given defects per 100."""
    rows = [(c, z, hour, int(i < n)) for (c, z, hour), n in rates.items() for i in range(100)]
    return spark.createDataFrame(rows, ROWS)


def test_scale_and_new_keys(spark, scratch_dir):
    # Carrier b has twice the defects of a, zone 2 three times those of zone 1, midday twice the others.
    rates = {(c, z, h): 2 * cf * zf * hf for c, cf in (("carrier a", 1), ("carrier b", 2)) for z, zf in (("zone 1", 1), ("zone 2", 3)) for h, hf in ((9, 1), (12, 2))}
    published = spark.createDataFrame([("Carrier A", 0.04), ("Carrier  X", 0.5), (" ", 0.9)], "carrier string, base_rate double")
    zones = spark.createDataFrame([("Zone 1", 0.5), ("Zone 2", 1.5), ("Zone 9", 2.0)], "zone string, multiplier double")
    changes = outputs.refresh_risk_lookups(spark, deliveries(spark, rates), published, zones, scratch_dir)
    got = {(r["kind"], r["key"]): tuple(r)[2:] for r in changes.collect()}
    wanted = {
        ("carrier", "carrier a"): (0.04, 0.04, 1.0), ("carrier", "carrier b"): (None, 0.08, None), ("carrier", "carrier x"): (0.5, 0.5, 1.0),
        ("zone", "zone 1"): (0.5, 0.5, 1.0), ("zone", "zone 2"): (1.5, 1.5, 1.0), ("zone", "zone 9"): (2.0, 2.0, 1.0),
        ("band", "midday"): (1.5, 2.0, 4 / 3), ("band", "other"): (1.0, 1.0, 1.0), ("band", "evening"): (1.4, 1.4, 1.0),
    }
    assert set(got) == set(wanted)
    for key, values in wanted.items():
        assert [v is None for v in got[key]] == [v is None for v in values]
        assert [v or 0 for v in got[key]] == pytest.approx([v or 0 for v in values], rel=1e-6), key
    written = {n: {tuple(r) for r in spark.read.parquet(f"{scratch_dir}/{n}").collect()} for n in ("carrier_rates", "zone_multipliers")}
    assert written["carrier_rates"] == {("Carrier A", 0.04), ("Carrier B", 0.08), ("Carrier  X", 0.5)}
    assert written["zone_multipliers"] == {("Zone 1", 0.5), ("Zone 2", 1.5), ("Zone 9", 2.0)}


def test_no_defects(spark, scratch_dir):
    rates = {("carrier a", "zone 1", 9): 0, ("carrier a", "zone 1", 12): 0}
    published = spark.createDataFrame([("Carrier A", 0.04)], "carrier string, base_rate double")
    zones = spark.createDataFrame([("Zone 1", 0.5)], "zone string, multiplier double")
    changes = outputs.refresh_risk_lookups(spark, deliveries(spark, rates), published, zones, scratch_dir)
    assert {r["key"]: r["new_value"] for r in changes.collect()} == {"carrier a": 0.0, "zone 1": 0.0, "midday": 0.0, "other": 0.0, "evening": 1.4}


def test_real_tables_keep_their_totals(spark, data_root):
    """The new values expect as many defects as observed, for every carrier, zone and band."""
    for sf in ("sf0.01", "odd"):
        folder = os.path.join(data_root, sf)
        new = {(r["kind"], r["key"]): r["new_value"] for r in outputs.risk_lookup_refresh_job(spark, folder).collect()}
        rows = inputs.current(spark, folder, ["carrier", "zone", "hour", "is_defect"]).toPandas().dropna()
        rows = rows[rows.hour.between(0, 23)]
        rows["band"] = ["midday" if 11 <= h <= 14 else "evening" if h >= 19 else "other" for h in rows.hour]
        rows["expected"] = [math.prod(new[k] for k in zip(("carrier", "zone", "band"), keys)) for keys in zip(rows.carrier, rows.zone, rows.band)]
        assert new["band", "other"] == pytest.approx(1.0)
        for kind in ("carrier", "zone", "band"):
            totals = rows.groupby(kind)[["expected", "is_defect"]].sum()
            assert totals.expected.values == pytest.approx(totals.is_defect.values, rel=1e-6, abs=1e-9)
        current = {r["zone"].lower(): r["multiplier"] for r in inputs.zone_multipliers(spark, folder).collect()}
        means = rows[rows.zone.isin(list(current))].zone.map(lambda z: (new["zone", z], current[z]))
        assert sum(m[0] for m in means) == pytest.approx(sum(m[1] for m in means))
