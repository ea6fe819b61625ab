"""Selections of delivery rows by carrier and zone, matched by key form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.keys import key_form, key_form_py


def _selected(column, names: Sequence[str]):
    wanted = sorted({k for k in (key_form_py(n) for n in names) if k is not None})
    if not wanted:
        return F.lit(False)
    # A null key never matches: isin over null is null, which the filter drops.
    return column.isin(wanted)


def filter_network(
    df: DataFrame,
    carriers: Sequence[str] | None = None,
    zones: Sequence[str] | None = None,
    keyed: bool = False,
) -> DataFrame:
    """Keep rows whose carrier and zone are both selected.

    ``carriers`` and ``zones`` are lists of names in any spelling, or None for no
    condition; an empty list keeps nothing.  Rows are matched on the key form of
    their values and returned unchanged.  Pass ``keyed=True`` when the columns
    already hold key forms.
    """
    for column, names in (("carrier", carriers), ("zone", zones)):
        if names is not None:
            df = df.where(_selected(F.col(column) if keyed else key_form(column), names))
    return df


def filter_segment(df: DataFrame, carrier: str, zone: str, keyed: bool = False) -> DataFrame:
    """Drill down to one carrier and zone segment, matched by key form."""
    return filter_network(df, [carrier], [zone], keyed=keyed)


def _selected_sql(column: str, names) -> str:
    from parcelscope.functions.keys import key_form_sql

    wanted = sorted({k for k in (key_form_py(n) for n in names) if k is not None})
    if not wanted:
        return "false"
    listed = ", ".join("'" + w.replace("'", "''") + "'" for w in wanted)
    return f"{key_form_sql(column)} IN ({listed})"


# Expected-result SQL (DuckDB, over a view named deliveries) for the selection queries.
FILTER_NETWORK_SQL = (
    "SELECT * FROM deliveries WHERE "
    + _selected_sql("carrier", ["Carrier D", "carrier i ", "CARRIER F"])
)


def _filter_segment_sql() -> str:
    from parcelscope.operators.current import CURRENT_DELIVERIES_SQL

    return (
        f"SELECT * FROM ({CURRENT_DELIVERIES_SQL}) AS cur WHERE "
        f"{_selected_sql('carrier', ['Carrier B'])} AND {_selected_sql('zone', ['Zone 02'])}"
    )


FILTER_SEGMENT_SQL = _filter_segment_sql()
