"""Repair of site names, against an edit distance written as a plain table. All misspelt names are made up for the test."""

from __future__ import annotations

import unicodedata

import pytest

from skyvane import jobs
from skyvane.plans.site_names import plain_name, repair_site_names
from skyvane.sources.tables import RUN_PREDICTIONS_SCHEMA, SITES_SCHEMA, WeatherTables
from tests import builders as b


def edits(a: str, c: str) -> int:
    row = list(range(len(c) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(c, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_names_get_the_one_site_that_is_near(spark):
    sites = spark.createDataFrame([(0, "Mỹ Lập", 10.0, 106.0), (1, "Bến A", 11.0, 106.0), (2, "Bến B", 12.0, 106.0)], SITES_SCHEMA)
    written = ["Mỹ Lập", " mỹ  LẬP ", unicodedata.normalize("NFD", "Mỹ Lập"), "My Lap", "Bến", "Bến AA", "Elsewhere", "", None]
    hours = ["2026-01-01 00:00:00", "2026-01-01 01:00:00", "2026-01-01T01:00", "no time", None]
    rows = [(i, name, hour, {}) for i, (name, hour) in enumerate((n, h) for n in written[1:] for h in hours)]
    rows.append((900, "Mỹ Lập", hours[0], {}))
    none = spark.createDataFrame([], RUN_PREDICTIONS_SCHEMA)
    found = {r.province: tuple(r)[2:] for r in repair_site_names(b.predictions(spark, rows), none, sites).collect()}
    assert found == {
        written[1]: (0, 0, "Mỹ Lập", 5, 1),
        written[2]: (0, 0, "Mỹ Lập", 5, 1),
        "My Lap": (2, 0, "Mỹ Lập", 5, 1),
        "Bến": (2, None, None, 5, 0),
        "Bến AA": (1, 1, "Bến A", 5, 2),
        "Elsewhere": (min(edits("elsewhere", plain_name(s)) for s in ("Mỹ Lập", "Bến A", "Bến B")), None, None, 5, 0),
        "": (5, None, None, 5, 0),
    }
    with pytest.raises(ValueError):
        repair_site_names(b.predictions(spark, rows), none, sites.limit(0))


def test_repair_of_the_tables_equals_a_loop(spark, odd):
    t = WeatherTables(spark, odd)
    sites = {r.province: r.site_ord for r in t.sites.collect() if r.province is not None}
    found = {(r.source, r.province): r for r in jobs.repair_site_names(spark, odd).collect()}
    wanted = {
        (source, r.province): r["count"]
        for source, table in (("predictions", t.predictions), ("run_predictions", t.run_predictions))
        for r in table.groupBy("province").count().collect()
        if r.province is not None and r.province not in sites
    }
    assert {key: r.n_rows for key, r in found.items()} == wanted and wanted
    for (_, name), r in found.items():
        distances = {site: edits(plain_name(name), plain_name(site)) for site in sites}
        near = [site for site, distance in distances.items() if distance == min(distances.values())]
        assert r.distance == min(distances.values())
        assert (r.site, r.site_ord) == ((near[0], sites[near[0]]) if len(near) == 1 and r.distance <= 2 else (None, None))
