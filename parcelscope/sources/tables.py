"""Readers of the delivery tables.

Every reader applies a declared schema and checks the input's own column names
first, so a missing column fails the job instead of turning into nulls.  Parquet
column pruning and filter pushdown still apply: the declared casts are plain
projections over the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelscope.schema import (
    CARRIER_RATE_SCHEMA,
    FACT_SCHEMA,
    RAW_OUTCOME_SCHEMA,
    REPORT_SCHEMA,
    ZONE_MULTIPLIER_SCHEMA,
    require_columns,
)


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<name>.parquet`` in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType, format: str = "parquet") -> DataFrame:
    """Read ``path`` in ``format`` with ``schema``; fail when a column is missing.

    CSV input must have a header row; its names are checked against the schema and
    values are parsed with the declared types.  Other formats are read with their
    own schema and each declared column is cast to its declared type.
    """
    if format == "csv":
        header = spark.read.option("header", True).csv(path).columns
        require_columns(header, schema, path)
        raw = (
            spark.read.schema(T.StructType([T.StructField(c, T.StringType()) for c in header]))
            .option("header", True)
            .option("mode", "FAILFAST")
            .csv(path)
        )
        return raw.select([_parse(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])
    raw = spark.read.format(format).load(path)
    require_columns(raw.columns, schema, path)
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _parse(c, data_type: T.DataType):
    if isinstance(data_type, T.StringType):
        return c
    if isinstance(data_type, T.TimestampType):
        return F.to_timestamp(c)
    if isinstance(data_type, T.DateType):
        return F.to_date(c)
    return c.cast(data_type)


def read_deliveries(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """The typed 13-column delivery fact table, one row per stored row, values as
    stored: no trimming, deduplication or validation."""
    return read_table(spark, path, FACT_SCHEMA, format)


def read_delivery_reports(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Delivery reports: the 13 fact columns plus ``updated_at``, every version and
    re-sent copy included."""
    return read_table(spark, path, REPORT_SCHEMA, format)


def read_raw_outcomes(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Raw outcome reports from drivers' devices."""
    return read_table(spark, path, RAW_OUTCOME_SCHEMA, format)


def read_carrier_rates(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """The published carrier base defect rates."""
    return read_table(spark, path, CARRIER_RATE_SCHEMA, format)


def read_zone_multipliers(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """The published zone risk multipliers."""
    return read_table(spark, path, ZONE_MULTIPLIER_SCHEMA, format)


# Expected-result SQL (DuckDB, over a view named deliveries): the fact table as stored.
READ_DELIVERIES_SQL = (
    "SELECT delivery_id, date, week, hour, zone, carrier, delivery_type, is_defect, defect_type, on_time, "
    "base_cost, redeliver_cost, total_cost FROM deliveries"
)
