"""Streaming jobs: restarts and replayed input give the batch answer."""

import datetime as dt
import os

import pytest

from parcelscope.operators.current import current_deliveries
from parcelscope.operators.network import network_kpis
from parcelscope.schema import REPORT_COLUMNS, REPORT_SCHEMA
from parcelscope.streaming import jobs, sink
from tests.compare import assert_same, spark_frame


def _row(i, day, hour=9, carrier="Carrier A", defect=0, cost=0.0, date=dt.date(2025, 11, 3), minute=0):
    # Made-up delivery reports for the streaming tests.
    return (i, date, 45, 12, "Zone 01", carrier, "Food", defect, "delay" if defect else None, 1 - defect,
            5.0, cost, 5.0 + cost, dt.datetime(2025, 11, day, hour, minute, 0))


FILES = [
    [_row(1, 3), _row(2, 3, carrier="carrier b "), _row(2, 3, carrier="carrier b ")],
    [_row(1, 4, defect=1, cost=30.0), _row(3, 4, date=dt.date(2025, 11, 4))],
    [_row(4, 20, date=dt.date(2025, 11, 4)), _row(3, 5, hour=10, date=dt.date(2025, 11, 4), defect=1, cost=7.5)],
]


def _write_feed(spark, folder, indexes, tag):
    for i in indexes:
        spark.createDataFrame(FILES[i], REPORT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"part-{tag}-{i}")
        )


def test_ingest_survives_restart_and_replay(spark, scratch_dir):
    feed, out = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "sink")
    _write_feed(spark, feed, [0], "a")
    jobs.stream_ingest(spark, feed + "/*", out, max_files_per_trigger=1)
    _write_feed(spark, feed, [1, 2], "a")
    _write_feed(spark, feed, [0, 1], "replayed")
    final = jobs.stream_ingest(spark, feed + "/*", out, max_files_per_trigger=1)
    everything = spark.createDataFrame([r for f in FILES for r in f], REPORT_SCHEMA)
    expected = current_deliveries(everything, keyed=()).select(*REPORT_COLUMNS)
    assert_same(spark_frame(final), spark_frame(expected))


def test_kpis_after_stops_equal_batch_kpis(spark, scratch_dir):
    feed, out = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "sink")
    for i in range(3):
        _write_feed(spark, feed, [i], "a")
        got = jobs.stream_kpis(spark, feed + "/*", out)
    everything = spark.createDataFrame([r for f in FILES for r in f], REPORT_SCHEMA)
    assert_same(spark_frame(got), spark_frame(network_kpis(current_deliveries(everything))))


def test_windows_send_late_reports_aside(spark, scratch_dir):
    feed, out = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "sink")
    _write_feed(spark, feed, [0, 1, 2], "a")
    stored = jobs.stream_windows(spark, feed + "/*", out, max_files_per_trigger=1)
    windows = {(r.date, r.carrier): (r.deliveries, r.defects, r.final) for r in stored.result(spark, "windows").collect()}
    # Delivery 4 arrived 16 days late and only appears in the late output.
    assert windows[(dt.date(2025, 11, 4), "carrier a")] == (1, 1, True)
    assert windows[(dt.date(2025, 11, 3), "carrier a")] == (1, 1, True)
    late = spark.read.parquet(os.path.join(out, "late")).select("delivery_id").collect()
    assert [r.delivery_id for r in late] == [4]


def test_arrivals_count_copies_once(spark, scratch_dir):
    feed, out = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "sink")
    _write_feed(spark, feed, [0, 1, 2], "a")
    _write_feed(spark, feed, [0], "replayed")
    got = {(r.window_start, r.carrier): (r.reports, r.defect_reports, r.distinct_deliveries)
           for r in jobs.stream_arrivals(spark, feed + "/*", out, max_files_per_trigger=2).collect()}
    assert got[(dt.datetime(2025, 11, 3, 9), "carrier b")] == (1, 0, 1)
    assert got[(dt.datetime(2025, 11, 3, 9), "carrier a")] == (1, 0, 1)
    assert sum(v[0] for v in got.values()) == 6


def test_alerts_and_windows_become_final_once(spark, scratch_dir):
    import datetime as dt

    feed, out = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "sink")
    # Made-up feed: a busy day with one bad carrier, then a late report that moves
    # the watermark past the day's allowance, then a normal report.
    day = dt.date(2025, 11, 3)
    busy = [(i, day, 45, 12, "Zone 01", "Carrier A" if i < 20 else "Carrier B", "Food", int(i >= 20), None,
             1, 5.0, 0.0, 5.0, dt.datetime(2025, 11, 3, 12, 0, i)) for i in range(40)]
    late = [(100, dt.date(2025, 10, 1), 40, 9, "Zone 01", "Carrier A", "Food", 0, None, 1, 5.0, 0.0, 5.0,
             dt.datetime(2025, 11, 9, 0, 0, 0))]
    after = [(101, dt.date(2025, 11, 5), 45, 9, "Zone 01", "Carrier A", "Food", 0, None, 1, 5.0, 0.0, 5.0,
              dt.datetime(2025, 11, 5, 10, 0, 0))]
    for i, rows in enumerate([busy, late, after]):
        spark.createDataFrame(rows, REPORT_SCHEMA).coalesce(1).write.parquet(os.path.join(feed, f"part-{i}"))
    jobs.stream_windows(spark, feed + "/*", out, max_files_per_trigger=1)
    emitted = spark.read.parquet(os.path.join(out, "final_alerts")).collect()
    assert [(r.date, r.carrier) for r in emitted] == [(day, "carrier b")]
    finals = spark.read.parquet(os.path.join(out, "final_windows")).where("date = DATE'2025-11-03'").count()
    assert finals == 2


def test_last_emitted_row_of_a_final_day_is_current(spark, scratch_dir):
    feed, out = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "sink")
    # Made-up reports of 3 November: a normal one, two exactly at the deadline, and, after a
    # later report has closed the day, one that was recorded in time but comes out of order
    # and one that moves the first delivery to another carrier.
    files = [[_row(1, 3)], [_row(2, 6, hour=0)], [_row(3, 6, hour=0)], [_row(9, 9, date=dt.date(2025, 11, 8))],
             [_row(4, 5, defect=1)], [_row(1, 5, carrier="Carrier B"), *[_row(i, 5, carrier="Carrier B", minute=1) for i in (2, 3, 4)]]]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, REPORT_SCHEMA).coalesce(1).write.parquet(os.path.join(feed, f"part-{i}"))
        windows = jobs.stream_windows(spark, feed + "/*", out)
        emitted = {}
        if i >= 3:
            for r in spark.read.parquet(os.path.join(out, "final_windows")).orderBy("v").collect():
                emitted[(r.date, r.carrier)] = (r.deliveries, r.defects)
        final = {(r.date, r.carrier): (r.deliveries, r.defects) for r in windows.result(spark, "windows").where("final").collect()}
        assert {k: v for k, v in emitted.items() if v[0]} == final
    assert final[(dt.date(2025, 11, 3), "carrier b")][0] == 2


def test_final_alert_is_withdrawn(spark, scratch_dir):
    feed, out = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "sink")
    # Made-up reports: carrier B has only defects until, after the day is closed, reports that
    # were recorded in time clear them.
    def busy(defect, minute):
        return [_row(i, 3, carrier="Carrier B", defect=defect, minute=minute) for i in range(20)]

    files = [[*busy(1, 0), *[_row(i, 3, defect=int(i < 30)) for i in range(20, 60)]], [_row(99, 9, date=dt.date(2025, 11, 8))], busy(0, 1)]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, REPORT_SCHEMA).coalesce(1).write.parquet(os.path.join(feed, f"part-{i}"))
        jobs.stream_windows(spark, feed + "/*", out)
    emitted = [(r["v"], r["carrier"], r["deliveries"], r["defects"], r["pooled"] is None) for r in spark.read.parquet(f"{out}/final_alerts").collect()]
    assert sorted(emitted) == [(1, "carrier b", 20, 20, False), (2, "carrier b", 0, 0, True)]


@pytest.mark.parametrize("job", [
    jobs.stream_ingest_deliveries, jobs.stream_network_kpis, jobs.stream_daily_segment_windows,
    jobs.stream_segment_alerts, jobs.stream_arrivals_by_hour,
])
def test_streams_read_one_file_and_many(spark, scratch_dir, sf001, job):
    many = os.path.join(scratch_dir, "many")
    spark.read.parquet(f"{sf001}/deliveries.parquet").repartition(4).write.parquet(f"{many}/deliveries.parquet")
    one = job(spark, sf001)
    assert one.count() > 0 or job is jobs.stream_segment_alerts
    assert_same(spark_frame(job(spark, many)), spark_frame(one))


def test_new_checkpoint_keeps_the_stored_table(spark, scratch_dir):
    feed, out = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "sink")
    for i in (0, 2):
        store = sink.SnapshotSink(out, REPORT_SCHEMA)
        _write_feed(spark, f"{feed}{i}", [i], "a")
        sink.run_available(sink.read_feed(spark, f"{feed}{i}/*"), store, checkpoint=f"{scratch_dir}/checkpoint{i}")
    assert {r.delivery_id for r in store.table(spark).collect()} == {1, 2, 3, 4}


def test_micro_batch_rewrites_only_its_dates(spark, scratch_dir):
    """Files of dates that a micro-batch leaves alone stay the ones written before."""
    feed, out = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "sink")

    def files(date):
        stored = sink.SnapshotSink(out, REPORT_SCHEMA).table(spark)
        return {r[0] for r in stored.where(f"date = DATE'{date}'").selectExpr("input_file_name()").distinct().collect()}

    _write_feed(spark, feed, [0, 1], "a")
    jobs.stream_ingest(spark, feed + "/*", out)
    third, fourth = files("2025-11-03"), files("2025-11-04")
    _write_feed(spark, feed, [2], "a")
    jobs.stream_ingest(spark, feed + "/*", out)
    assert files("2025-11-03") == third and files("2025-11-04").isdisjoint(fourth)
