"""Site and catalog checks on tables built with broken rows."""

from __future__ import annotations

from skyvane.plans.demand import check_catalog, check_sites
from skyvane.sources.tables import CATALOG_SCHEMA, SITES_SCHEMA


def test_check_sites_names_first_broken_rule(spark):
    # Site names and points are made up for the test; rows 1-6 are broken on purpose.
    rows = [
        (0, "Alpha", 10.0, 106.0),
        (1, None, 11.0, 106.0),
        (2, "Beta", float("nan"), float("inf")),
        (3, "Gamma", 95.0, 106.0),
        (4, "Alpha", 12.0, 106.0),
        (5, "Delta", 10.0, 106.0),
        (6, "Alpha", 10.0, 106.0),
        (7, "Epsilon", -90.0, 180.0),
    ]
    got = {r["site_ord"]: r["problem"] for r in check_sites(spark.createDataFrame(rows, SITES_SCHEMA)).collect()}
    assert got == {1: "null_value", 2: "non_finite", 3: "out_of_range", 4: "duplicate_name",
                   5: "duplicate_point", 6: "duplicate_name"}


def test_check_catalog_positions_and_repeats(spark):
    rows = [
        ("hourly", 0, "temperature_2m", False),
        ("hourly", 1, "precipitation", False),
        ("daily", 0, "sunrise", True),
        ("daily", 2, "sunset", True),
        ("daily", 3, "sunset", True),
        ("current", 1, "wind_speed_10m", False),
    ]
    got = {r["resolution"]: tuple(r)[1:] for r in check_catalog(spark.createDataFrame(rows, CATALOG_SCHEMA)).collect()}
    assert got == {"hourly": (2, True, 0, 0), "daily": (3, False, 3, 1), "current": (1, False, 0, 0)}
