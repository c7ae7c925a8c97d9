"""Reading small dimension tables (sites, catalog) at plan-building time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row


def collect_small(df: DataFrame, max_rows: int, what: str) -> list[Row]:
    """Rows of a table that must stay a small dimension, in one bounded job.

    At most ``max_rows + 1`` rows ever reach the driver; more than
    ``max_rows`` fails fast instead of growing the plan.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; it must stay a small dimension table")
    return rows
