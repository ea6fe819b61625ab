"""Readers of the delivery tables with declared schemas, and the CSV sink."""

from parcelscope.sources.tables import (
    read_carrier_rates,
    read_deliveries,
    read_delivery_reports,
    read_raw_outcomes,
    read_zone_multipliers,
    table_path,
)

__all__ = [
    "read_carrier_rates", "read_deliveries", "read_delivery_reports",
    "read_raw_outcomes", "read_zone_multipliers", "table_path",
]
