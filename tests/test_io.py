"""Readers and writers: declared schemas, missing columns, CSV round trips."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from parcelscope.operators.segments import export_segments_csv, segment_stats
from parcelscope.operators.current import current_deliveries
from parcelscope.plans.outputs import ingest_deliveries
from parcelscope.schema import FACT_COLUMNS, MissingColumnsError
from parcelscope.sources.tables import read_deliveries, read_delivery_reports, table_path
from tests.compare import assert_same, spark_frame
from tests.fixture import nine_row_reports


def test_csv_and_parquet_read_the_same(spark, scratch_dir):
    reports = nine_row_reports(spark)
    parquet, csv = os.path.join(scratch_dir, "p"), os.path.join(scratch_dir, "c")
    reports.write.parquet(parquet)
    reports.write.option("header", True).csv(csv)
    a = read_deliveries(spark, parquet)
    b = read_deliveries(spark, csv, format="csv")
    assert a.columns == list(FACT_COLUMNS) == b.columns
    assert a.schema == b.schema
    assert_same(spark_frame(a), spark_frame(b))


def test_missing_column_fails(spark, scratch_dir):
    path = os.path.join(scratch_dir, "p")
    nine_row_reports(spark).drop("hour").write.parquet(path)
    with pytest.raises(MissingColumnsError):
        read_deliveries(spark, path)
    csv = os.path.join(scratch_dir, "c")
    nine_row_reports(spark).drop("zone").write.option("header", True).csv(csv)
    with pytest.raises(MissingColumnsError):
        read_delivery_reports(spark, csv, format="csv")


def test_reader_keeps_every_stored_row(spark, sf001):
    raw = read_deliveries(spark, table_path(sf001, "deliveries"))
    assert raw.count() == spark.read.parquet(table_path(sf001, "deliveries")).count()


def test_export_writes_one_headed_csv_in_rate_order(spark, scratch_dir):
    seg = segment_stats(current_deliveries(nine_row_reports(spark)))
    out = os.path.join(scratch_dir, "export")
    rows = export_segments_csv(seg, out).collect()
    files = glob.glob(os.path.join(out, "*.csv"))
    assert len(files) == 1
    lines = open(files[0]).read().splitlines()
    assert lines[0] == "carrier,zone,deliveries,defects,redeliver_cost,defect_rate,ratio_to_avg"
    assert [r.defect_rate for r in rows] == sorted((r.defect_rate for r in rows), reverse=True)
    assert [(r.carrier, r.zone) for r in rows] == [("carrier d", "zone 2"), ("carrier a", "zone 2"), ("carrier a", "zone 1")]


def test_ingest_rerun_writes_same_tables(spark, sf001, scratch_dir):
    source = table_path(sf001, "deliveries")
    out = os.path.join(scratch_dir, "ingest")
    first = spark_frame(ingest_deliveries(spark, source, out))
    second = spark_frame(ingest_deliveries(spark, source, out))
    assert_same(first, second)
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    total = spark.read.parquet(source).select("delivery_id").distinct().count()
    assert len(first) + quarantine.count() == total
    assert quarantine.where(F.col("reason").isNull()).count() == 0
