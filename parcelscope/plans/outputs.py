"""Jobs that write results: the segment CSV, the curated deliveries table with its
quarantine, and the defect model.  Each takes an output folder, or writes under a
new run folder in the session's shared root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelscope.operators import model, quality, risk, segments, settlement
from parcelscope.operators.current import current_deliveries
from parcelscope.plans.inputs import SEGMENT_COLUMNS, carrier_rates, current, raw_outcomes, zone_multipliers
from parcelscope.plans.inputs import reports as read_reports
from parcelscope.schema import REPORT_SCHEMA
from parcelscope.session import run_folder
from parcelscope.sources.tables import read_delivery_reports, table_path


def export_segments_csv_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the per-segment CSV for ``tables_dir`` and return its rows."""
    out = out or f"{run_folder(spark, 'export_segments_csv')}/segments"
    seg = segments.segment_stats(current(spark, tables_dir, SEGMENT_COLUMNS))
    return segments.export_segments_csv(seg, out)


def ingest_deliveries(
    spark: SparkSession, source: str, out: str, format: str = "parquet"
) -> DataFrame:
    """Load raw delivery reports from ``source`` with the declared schema, keep each
    delivery's latest version in key form, and write ``out/curated`` (deliveries
    passing validation) and ``out/quarantine`` (the others, with the first rule
    they break).  Both are overwritten, so a rerun on the same input writes the
    same tables.  Returns the curated table as written."""
    reports = read_delivery_reports(spark, source, format)
    cur = current_deliveries(reports)
    # Both outputs derive from one deduplicating aggregation: write the keyed
    # current table once and read it back, so the aggregation runs once and the
    # two writes start from stored data.
    staged = f"{out}/_current"
    cur.write.mode("overwrite").parquet(staged)
    cur = spark.read.schema(cur.schema).parquet(staged)
    quality.curated_deliveries(cur).write.mode("overwrite").parquet(f"{out}/curated")
    quality.quarantine_deliveries(cur).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{out}/curated")


def ingest_deliveries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the deliveries of ``tables_dir`` into a new run folder."""
    return ingest_deliveries(spark, table_path(tables_dir, "deliveries"), run_folder(spark, "ingest_deliveries"))


def settle_deliveries(spark: SparkSession, reports: DataFrame, outcomes: DataFrame, out: str) -> DataFrame:
    """Write ``out/settled``, every delivery with its latest known outcome and cost, and
    ``out/orphans``, the outcomes of deliveries that no report names.  Both are overwritten.
    Returns the settled table as written."""
    both = settlement.deliveries_with_outcomes(reports, outcomes)
    # Both outputs come from one join, so it is written once and read back.
    staged = f"{out}/_both"
    both.write.mode("overwrite").parquet(staged)
    both = spark.read.schema(both.schema).parquet(staged)
    settled = settlement.settled_deliveries(both)
    settled.write.mode("overwrite").parquet(f"{out}/settled")
    settlement.orphan_outcomes(both).write.mode("overwrite").parquet(f"{out}/orphans")
    return spark.read.schema(settled.schema).parquet(f"{out}/settled")


def settle_deliveries_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Settle the deliveries of ``tables_dir`` with their outcome reports."""
    out = out or run_folder(spark, "settle_deliveries")
    return settle_deliveries(spark, read_reports(spark, tables_dir), raw_outcomes(spark, tables_dir), out)


def refresh_risk_lookups(
    spark: SparkSession, cur: DataFrame, rates: DataFrame, multipliers: DataFrame, out: str
) -> DataFrame:
    """Refit the published risk lookups to the current deliveries ``cur`` and write the new
    ones to ``out/carrier_rates`` and ``out/zone_multipliers``, which are overwritten;
    returns how far each value moved, as written to ``out/changes``."""
    changes = risk.refreshed_factors(risk.fit_risk_factors(cur), rates, multipliers)
    changes.coalesce(1).write.mode("overwrite").parquet(f"{out}/changes")
    changes = spark.read.schema(changes.schema).parquet(f"{out}/changes")
    for name, lookup, key, value, places in (
        ("carrier_rates", rates, "carrier", "base_rate", 3), ("zone_multipliers", multipliers, "zone", "multiplier", 2),
    ):
        new = risk.refreshed_lookup(changes, lookup, key, value, places)
        new.orderBy(key).coalesce(1).write.mode("overwrite").parquet(f"{out}/{name}")
    return changes


def risk_lookup_refresh_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Refresh the risk lookups of ``tables_dir`` in a new run folder."""
    out = out or run_folder(spark, "risk_lookup_refresh")
    cur = current(spark, tables_dir, ["carrier", "zone", "hour", "is_defect"])
    return refresh_risk_lookups(spark, cur, carrier_rates(spark, tables_dir), zone_multipliers(spark, tables_dir), out)


def defect_risk_model_job(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Train the defect model on deliveries before the cut date, save it, and score
    the later deliveries with the saved model."""
    from parcelscope.plans.reports import MODEL_CUTOFF

    model_path = model_path or f"{run_folder(spark, 'defect_risk_model')}/model"
    cur = current(spark, tables_dir, ["date", "hour", "carrier", "zone", "delivery_type", "is_defect"])
    return model.defect_risk_model(cur, MODEL_CUTOFF, model_path)
