"""Declared schemas, readers and writers for the service's tables."""

from skyvane.sources.tables import (
    CATALOG_SCHEMA,
    MODEL_REPORTS_SCHEMA,
    PAYLOADS_SCHEMA,
    PREDICTIONS_SCHEMA,
    REQUESTS_SCHEMA,
    SITES_SCHEMA,
    WEATHER_REQUESTS_SCHEMA,
    WeatherTables,
    read_table,
)

__all__ = [
    "CATALOG_SCHEMA",
    "MODEL_REPORTS_SCHEMA",
    "PAYLOADS_SCHEMA",
    "PREDICTIONS_SCHEMA",
    "REQUESTS_SCHEMA",
    "SITES_SCHEMA",
    "WEATHER_REQUESTS_SCHEMA",
    "WeatherTables",
    "read_table",
]
