"""Declared schemas of the delivery tables.

Nothing is inferred: every reader applies one of these schemas and fails early when
a declared column is missing from the input.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 columns of the delivery fact table, in order.
FACT_COLUMNS = (
    "delivery_id", "date", "week", "hour", "zone", "carrier", "delivery_type",
    "is_defect", "defect_type", "on_time", "base_cost", "redeliver_cost", "total_cost",
)

FACT_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("zone", T.StringType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("delivery_type", T.StringType()),
    T.StructField("is_defect", T.IntegerType()),
    T.StructField("defect_type", T.StringType()),
    T.StructField("on_time", T.IntegerType()),
    T.StructField("base_cost", T.DoubleType()),
    T.StructField("redeliver_cost", T.DoubleType()),
    T.StructField("total_cost", T.DoubleType()),
])

# A delivery report: the fact columns plus the time this version was recorded.
REPORT_COLUMNS = FACT_COLUMNS + ("updated_at",)
REPORT_SCHEMA = T.StructType(FACT_SCHEMA.fields + [T.StructField("updated_at", T.TimestampType())])

RAW_OUTCOME_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("is_defect", T.BooleanType()),
    T.StructField("defect_type", T.StringType()),
    T.StructField("on_time", T.BooleanType()),
    T.StructField("base_cost", T.DoubleType()),
    T.StructField("redeliver_cost", T.DoubleType()),
    T.StructField("reported_at", T.TimestampType()),
])

CARRIER_RATE_SCHEMA = T.StructType([
    T.StructField("carrier", T.StringType()),
    T.StructField("base_rate", T.DoubleType()),
])

ZONE_MULTIPLIER_SCHEMA = T.StructType([
    T.StructField("zone", T.StringType()),
    T.StructField("multiplier", T.DoubleType()),
])

# The defect types the network's rules know, in key form.
DEFECT_TYPES = ("mis-sort", "delay", "damage")


class MissingColumnsError(ValueError):
    """Raised when an input lacks a declared column."""


def require_columns(available, schema: T.StructType, source: str) -> None:
    """Fail when any column of ``schema`` is absent from ``available`` names."""
    have = {name.lower() for name in available}
    missing = [f.name for f in schema.fields if f.name.lower() not in have]
    if missing:
        raise MissingColumnsError(f"{source} lacks declared column(s): {', '.join(missing)}")
