"""Inputs shared by the jobs: the tables of a folder, read with declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from parcelscope.operators.current import KEY_COLUMNS, current_deliveries
from parcelscope.operators.filters import filter_network
from parcelscope.schema import FACT_COLUMNS, REPORT_COLUMNS, REPORT_SCHEMA
from parcelscope.sources.tables import (
    read_carrier_rates,
    read_delivery_reports,
    read_raw_outcomes,
    read_zone_multipliers,
    table_path,
)

# The table of current deliveries in a folder made by ``prepare_tables``.
PREPARED = "current_deliveries"


def reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored delivery report of ``tables_dir``."""
    return read_delivery_reports(spark, table_path(tables_dir, "deliveries"))


def current(
    spark: SparkSession, tables_dir: str, columns: Iterable[str] | None = None, keyed: Iterable[str] = KEY_COLUMNS
) -> DataFrame:
    """Current deliveries of ``tables_dir`` with only ``columns`` carried through
    the deduplicating shuffle, text keys in key form.  In a folder made by
    ``prepare_tables`` they are read as they are."""
    if tuple(keyed) == KEY_COLUMNS:
        try:
            prepared = spark.read.schema(REPORT_SCHEMA).parquet(table_path(tables_dir, PREPARED))
        except AnalysisException:  # a folder of raw tables
            pass
        else:
            return prepared.select("delivery_id", "updated_at", *(FACT_COLUMNS[1:] if columns is None else columns))
    return current_deliveries(reports(spark, tables_dir), columns, keyed)


def prepare_tables(spark: SparkSession, tables_dir: str, out: str, carriers=None, zones=None) -> str:
    """Write the current deliveries of ``tables_dir`` to the folder ``out``, for the chosen
    carriers and zones (default: all), with the risk lookups.

    Reports of current deliveries take the new folder in place of ``tables_dir``: they then
    cover the selection, and the feed is not deduplicated again.  Returns ``out``."""
    selected = filter_network(current(spark, tables_dir), carriers, zones, keyed=True)
    for name, table in (
        (PREPARED, selected.select(*REPORT_COLUMNS)), ("carrier_rates", carrier_rates(spark, tables_dir)), ("zone_multipliers", zone_multipliers(spark, tables_dir)),
    ):
        table.write.mode("overwrite").parquet(table_path(out, name))
    return out


def raw_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw_outcomes(spark, table_path(tables_dir, "raw_outcomes"))


def carrier_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_carrier_rates(spark, table_path(tables_dir, "carrier_rates"))


def zone_multipliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_zone_multipliers(spark, table_path(tables_dir, "zone_multipliers"))


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back, so that several steps can start from it and
    a lost executor costs a re-read."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


SEGMENT_COLUMNS = ("carrier", "zone", "is_defect", "redeliver_cost")
