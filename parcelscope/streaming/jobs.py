"""The streaming jobs: ingest, network KPIs, daily segment windows with a lateness
allowance, segment alerts, and arrivals per hour.

Each has a function of (spark, source folder, output folder) that runs the stream
over what the feed holds, and a job of (spark, tables_dir) that streams the
``deliveries`` table of a tables folder into a new run folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelscope.functions.calendar import MICROS_PER_DAY, date_start_micros, utc_day, utc_hour_start
from parcelscope.functions.numeric import exact_sum0, pct
from parcelscope.operators.current import with_key_forms
from parcelscope.operators.network import network_kpis
from parcelscope.schema import REPORT_COLUMNS, REPORT_SCHEMA
from parcelscope.session import run_folder
from parcelscope.plans.snapshots import read_snapshot
from parcelscope.streaming.sink import SnapshotSink, read_feed, run_available

ALLOWED_LATENESS_DAYS = 2

_WATERMARK_SCHEMA = T.StructType([T.StructField("watermark", T.TimestampType())])
_WINDOWS_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("deliveries", T.LongType()),
    T.StructField("defects", T.LongType()),
    T.StructField("defect_rate", T.DoubleType()),
    T.StructField("redeliver_cost", T.DoubleType()),
    T.StructField("final", T.BooleanType()),
])
_ALERTS_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("deliveries", T.LongType()),
    T.StructField("defects", T.LongType()),
    T.StructField("defect_rate", T.DoubleType()),
    T.StructField("pooled", T.DoubleType()),
    T.StructField("final", T.BooleanType()),
])


def _schema(columns) -> T.StructType:
    by_name = {f.name: f for f in REPORT_SCHEMA.fields}
    return T.StructType([by_name["delivery_id"], by_name["updated_at"], *[by_name[c] for c in columns]])


def _run(spark, source_dir, out, sink, file_glob, max_files_per_trigger):
    run_available(read_feed(spark, source_dir, file_glob, max_files_per_trigger), sink)
    return sink


def deliveries_feed(tables_dir: str) -> str:
    """The ``deliveries`` table of a tables folder as a stream's source.  A stream takes
    a single file only through a pattern, which finds a folder of part files as well."""
    return f"{tables_dir}/deliveries.parque[t]"


# Ingest
def stream_ingest(
    spark: SparkSession, source_dir: str, out: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep each delivery's latest version, all 14 columns as stored, in the sink
    table ``out/table``; late rows count however late they are."""
    sink = SnapshotSink(out, REPORT_SCHEMA)
    _run(spark, source_dir, out, sink, file_glob, max_files_per_trigger)
    return sink.table(spark).select(*REPORT_COLUMNS)


def stream_ingest_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_ingest(spark, deliveries_feed(tables_dir), run_folder(spark, "stream_ingest_deliveries"))


# Network KPIs
_KPI_COLUMNS = ["date", "is_defect", "on_time", "total_cost", "redeliver_cost"]


def stream_kpis(
    spark: SparkSession, source_dir: str, out: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Headline KPIs over each delivery's latest version received so far, written
    after every micro-batch to ``out/kpis``; returns the latest."""
    sink = SnapshotSink(
        out, _schema(_KPI_COLUMNS), results={"kpis": lambda table, batch, version: network_kpis(table)},
    )
    _run(spark, source_dir, out, sink, file_glob, max_files_per_trigger)
    return sink.result(spark, "kpis")


def stream_network_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_kpis(spark, deliveries_feed(tables_dir), run_folder(spark, "stream_network_kpis"))


# Daily windows with a lateness allowance
_WINDOW_COLUMNS = ["date", "carrier", "zone", "is_defect", "redeliver_cost"]


def is_accepted(lateness_days: int = ALLOWED_LATENESS_DAYS):
    """A report counts for its delivery day when the date is known and it arrives
    no later than the end of that day plus the allowance (dates as UTC midnight)."""
    deadline = date_start_micros("date") + F.lit((1 + lateness_days) * MICROS_PER_DAY)
    return F.col("date").isNotNull() & (F.unix_micros("updated_at") <= deadline)


def _window_final(watermark, lateness_days: int = ALLOWED_LATENESS_DAYS):
    if watermark is None:
        return F.lit(False)
    deadline = date_start_micros("date") + F.lit((1 + lateness_days) * MICROS_PER_DAY)
    return deadline < F.unix_micros(F.lit(watermark).cast("timestamp"))


def daily_segment_windows(table: DataFrame) -> DataFrame:
    """Per (date, carrier, zone) of the counted reports: deliveries, defects, rate
    and redelivery cost."""
    keyed = with_key_forms(table, ["carrier", "zone"])
    return keyed.groupBy("date", "carrier", "zone").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("is_defect").cast("long").alias("defects"),
        exact_sum0("redeliver_cost").alias("redeliver_cost"),
    ).select(
        "date", "carrier", "zone", "deliveries", "defects",
        pct("defects", "deliveries").alias("defect_rate"), "redeliver_cost",
    )


def segment_alerts(table: DataFrame, factor: float = 2.0, min_deliveries: int = 10) -> DataFrame:
    """Segments whose daily defect rate is at least ``factor`` times that day's
    pooled rate, with at least ``min_deliveries`` counted reports."""
    return alerts_from_windows(daily_segment_windows(table), factor, min_deliveries)


def alerts_from_windows(windows: DataFrame, factor: float = 2.0, min_deliveries: int = 10) -> DataFrame:
    """The alerts of ``daily_segment_windows`` rows: segments with known carrier
    and zone, the day's pooled rate taken over those segments."""
    known = windows.where(F.col("carrier").isNotNull() & F.col("zone").isNotNull())
    day = Window.partitionBy("date")
    rated = known.withColumn("pooled", pct(F.sum("defects").over(day), F.sum("deliveries").over(day)))
    return rated.where(
        (F.col("deliveries") >= min_deliveries) & (F.col("defect_rate") >= F.lit(factor) * F.col("pooled"))
    ).select("date", "carrier", "zone", "deliveries", "defects", "defect_rate", "pooled")


def _max_seen(table: DataFrame):
    row = table.agg(F.max("updated_at").alias("m")).first()
    return None if row is None else row.m


def stream_windows(
    spark: SparkSession,
    source_dir: str,
    out: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    lateness_days: int = ALLOWED_LATENESS_DAYS,
    factor: float = 2.0,
    min_deliveries: int = 10,
) -> SnapshotSink:
    """Run the daily-window stream.  Late reports go to ``out/late``; counted
    reports keep each delivery's latest version in ``out/table``; after each
    micro-batch ``out/windows`` and ``out/alerts`` hold all daily results with a
    ``final`` flag, and ``out/final_windows`` and ``out/final_alerts`` hold what
    became final in that batch: the days whose allowance passed, and corrected rows
    of final days that a report still in time, but received out of order, has
    changed (a segment that lost all its deliveries has a row of zeros, and so has an alert
    that no longer holds).  The watermark is the latest ``updated_at`` received so far, late
    reports included; ``out/watermark`` keeps it per micro-batch."""
    accepted = is_accepted(lateness_days)

    marks = {}

    def watermarks(batch, version):
        # The latest updated_at received up to and including this micro-batch,
        # late reports included, kept as a one-row snapshot per batch so the next
        # batch knows which days were already final.
        if version not in marks:
            marks.clear()
            before = None
            if version > 0:
                row = read_snapshot(batch.sparkSession, f"{out}/watermark", version - 1, _WATERMARK_SCHEMA).first()
                before = None if row is None else row.watermark
            seen = [m for m in (before, _max_seen(batch.select("updated_at"))) if m is not None]
            marks[version] = (max(seen) if seen else None, before)
        return marks[version]

    def watermark_row(table, batch, version):
        now, _ = watermarks(batch, version)
        return batch.sparkSession.createDataFrame([(now,)], _WATERMARK_SCHEMA)

    def windows_now(version):
        # Written first in each micro-batch; the alert and final views read it.
        return read_snapshot(spark, f"{out}/windows", version, _WINDOWS_SCHEMA)

    def all_windows(table, batch, version):
        watermark, _ = watermarks(batch, version)
        return daily_segment_windows(table).withColumn("final", _window_final(watermark, lateness_days))

    def alerts(table, batch, version):
        watermark, _ = watermarks(batch, version)
        rows = alerts_from_windows(windows_now(version).drop("final"), factor, min_deliveries)
        return rows.withColumn("final", _window_final(watermark, lateness_days))

    def newly_final(name):
        def build(table, batch, version):
            schema = _ALERTS_SCHEMA if name == "alerts" else _WINDOWS_SCHEMA
            rows = read_snapshot(spark, f"{out}/{name}", version, schema).where("final").drop("final")
            if version == 0:
                return rows
            emitted = read_snapshot(spark, f"{out}/{name}", version - 1, schema).where("final").drop("final")
            same = [F.col(f"now.{k}").eqNullSafe(F.col(f"before.{k}")) for k in ("date", "carrier", "zone")]
            gone = emitted.alias("before").where("deliveries > 0").join(rows.alias("now"), same, "left_anti")
            none = {f.name: F.lit(None if f.name in ("defect_rate", "pooled") else 0).cast(f.dataType) for f in gone.schema.fields[3:]}
            return rows.subtract(emitted).unionByName(gone.withColumns(none))
        return build

    sink = SnapshotSink(
        out, _schema(_WINDOW_COLUMNS),
        prepare=lambda batch: batch.where(accepted),
        results={
            "watermark": watermark_row,
            "windows": all_windows,
            "alerts": alerts,
            "final_windows": newly_final("windows"),
            "final_alerts": newly_final("alerts"),
        },
        side={"late": lambda batch: batch.where(~accepted)},
    )
    _run(spark, source_dir, out, sink, file_glob, max_files_per_trigger)
    return sink


def stream_daily_segment_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    sink = stream_windows(spark, deliveries_feed(tables_dir), run_folder(spark, "stream_daily_segment_windows"))
    return sink.result(spark, "windows").drop("final")


def stream_segment_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    sink = stream_windows(spark, deliveries_feed(tables_dir), run_folder(spark, "stream_segment_alerts"))
    return sink.result(spark, "alerts").drop("final")


# Arrivals per hour
_ARRIVAL_COLUMNS = ["date", "carrier", "is_defect"]


def arrivals_by_hour(table: DataFrame) -> DataFrame:
    """Reports, defect reports and distinct deliveries per arrival hour and carrier."""
    keyed = with_key_forms(table, ["carrier"])
    return keyed.groupBy(utc_hour_start("updated_at").alias("window_start"), "carrier").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("is_defect") == 1).alias("defect_reports"),
        F.count_distinct("delivery_id").alias("distinct_deliveries"),
    )


def stream_arrivals(
    spark: SparkSession, source_dir: str, out: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Distinct reports received so far in ``out/table``, by day of arrival; arrivals per
    hour and carrier after every micro-batch in ``out/arrivals``."""
    sink = SnapshotSink(
        out, _schema(_ARRIVAL_COLUMNS),
        prepare=lambda batch: batch.withColumn("date", utc_day("updated_at")),
        results={"arrivals": lambda table, batch, version: arrivals_by_hour(table)},
        keys=("delivery_id", "updated_at"),
    )
    _run(spark, source_dir, out, sink, file_glob, max_files_per_trigger)
    return sink.result(spark, "arrivals")


def stream_arrivals_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_arrivals(spark, deliveries_feed(tables_dir), run_folder(spark, "stream_arrivals_by_hour"))


# Expected-result SQL (DuckDB, over a view named deliveries) for the streaming results.
def _expected_sql():
    from parcelscope.functions.keys import key_form_sql
    from parcelscope.functions.numeric import sql_exact_sum

    accepted = f"""
WITH acc AS (SELECT * FROM deliveries
             WHERE date IS NOT NULL AND epoch_us(updated_at) <= epoch_us(CAST(date AS TIMESTAMP)) + 3 * 86400000000),
cur AS (SELECT delivery_id, date, {key_form_sql('carrier')} AS carrier, {key_form_sql('zone')} AS zone, is_defect,
               redeliver_cost
        FROM acc QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY updated_at DESC) = 1)
"""
    windows = accepted + f"""
SELECT date, carrier, zone, CAST(count(*) AS BIGINT) AS deliveries, CAST(sum(is_defect) AS BIGINT) AS defects,
       sum(is_defect) / count(*) * 100 AS defect_rate, coalesce({sql_exact_sum('redeliver_cost')}, 0.0) AS redeliver_cost
FROM cur GROUP BY date, carrier, zone
"""
    alerts = accepted + """,
d AS (SELECT date, carrier, zone, CAST(count(*) AS BIGINT) AS deliveries, CAST(sum(is_defect) AS BIGINT) AS defects
      FROM cur WHERE carrier IS NOT NULL AND zone IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, defects / deliveries * 100 AS defect_rate,
             sum(defects) OVER (PARTITION BY date) / sum(deliveries) OVER (PARTITION BY date) * 100 AS pooled FROM d)
SELECT date, carrier, zone, deliveries, defects, defect_rate, pooled FROM r
WHERE deliveries >= 10 AND defect_rate >= 2 * pooled
"""
    arrivals = f"""
WITH v AS (SELECT DISTINCT ON (delivery_id, updated_at) delivery_id, updated_at, carrier, is_defect FROM deliveries)
SELECT make_timestamp((epoch_us(updated_at) // 3600000000) * 3600000000) AS window_start,
       {key_form_sql('carrier')} AS carrier, CAST(count(*) AS BIGINT) AS reports,
       CAST(count(*) FILTER (WHERE is_defect = 1) AS BIGINT) AS defect_reports,
       CAST(count(DISTINCT delivery_id) AS BIGINT) AS distinct_deliveries
FROM v GROUP BY 1, 2
"""
    return windows, alerts, arrivals


STREAM_DAILY_SEGMENT_WINDOWS_SQL, STREAM_SEGMENT_ALERTS_SQL, STREAM_ARRIVALS_BY_HOUR_SQL = _expected_sql()
