"""Current deliveries: the latest version of each delivery, keys in key form.

A delivery is reported several times: later versions carry a larger ``updated_at``
and re-sent copies repeat a row exactly.  The current row of a delivery is the one
with the latest ``updated_at``.  It is found with one aggregation keyed by
``delivery_id`` that keeps the maximum of a struct led by ``updated_at`` (or, when
every carried column is fixed-width, each column's value at the latest
``updated_at``, which Spark aggregates by hash); partial aggregation runs before
the shuffle, so a delivery reported very often, or many copies, never gather in
one task.  Only the columns a caller needs are carried.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.keys import key_form
from parcelscope.schema import FACT_COLUMNS

# Column types whose aggregation buffers are fixed-width.
_FIXED_WIDTH = {"int", "bigint", "double", "boolean", "date", "timestamp", "smallint", "tinyint", "float"}

# Text columns whose spelling varies in the feed.
KEY_COLUMNS = ("carrier", "zone", "delivery_type", "defect_type")


def latest_versions(
    reports: DataFrame,
    columns: Iterable[str] | None = None,
    key: str = "delivery_id",
    version: str = "updated_at",
) -> DataFrame:
    """One row per ``key``: the values of ``columns`` in the row with the largest
    ``version``.  Rows equal in ``key`` and ``version`` must be copies."""
    if columns is None:
        columns = [c for c in reports.columns if c not in (key, version)]
    columns = [c for c in columns if c not in (key, version)]
    types = dict(reports.dtypes)
    if all(types[c] in _FIXED_WIDTH for c in columns):
        # Fixed-width buffers let Spark aggregate by hash instead of by sort; each
        # column takes its value from the row with the latest version.
        return reports.groupBy(key).agg(
            F.max(version).alias(version), *[F.max_by(c, version).alias(c) for c in columns]
        )
    latest = F.max(F.struct(F.col(version), *[F.col(c) for c in columns])).alias("_latest")
    return reports.groupBy(key).agg(latest).select(key, *[f"_latest.{c}" for c in [version, *columns]])


def with_key_forms(df: DataFrame, columns: Iterable[str] = KEY_COLUMNS) -> DataFrame:
    """Replace each listed text column that ``df`` has by its key form."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: key_form(c) for c in present}) if present else df


def current_deliveries(
    reports: DataFrame,
    columns: Iterable[str] | None = None,
    keyed: Iterable[str] = KEY_COLUMNS,
) -> DataFrame:
    """Current deliveries with ``columns`` (default: all 13 fact columns) and
    ``updated_at``; the ``keyed`` text columns are returned in key form."""
    columns = list(FACT_COLUMNS[1:] if columns is None else columns)
    return with_key_forms(latest_versions(reports, columns), keyed)


# Current deliveries in DuckDB SQL over a view named ``deliveries``, text keys in key
# form: the shared start of the expected-result queries.
CURRENT_DELIVERIES_SQL = (
    "SELECT * FROM deliveries "
    "QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY updated_at DESC) = 1"
)


def _keyed_current_sql() -> str:
    from parcelscope.functions.keys import key_form_sql
    from parcelscope.schema import REPORT_COLUMNS

    cols = ", ".join(f"{key_form_sql(c)} AS {c}" if c in KEY_COLUMNS else c for c in REPORT_COLUMNS)
    return f"SELECT {cols} FROM ({CURRENT_DELIVERIES_SQL}) AS latest"


KEYED_CURRENT_SQL = _keyed_current_sql()
