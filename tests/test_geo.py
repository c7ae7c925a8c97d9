"""Nearest-site matching against a brute-force scan and hand-written cases."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from skyvane.operators.geo import site_distance_pairs, with_nearest_site
from skyvane.sources.tables import read_table


def brute_force(lat, lon, sites):
    def km(s):
        p1, p2 = math.radians(lat), math.radians(s["lat"])
        a = math.sin(math.radians(s["lat"] - lat) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
            math.radians(s["lon"] - lon) / 2
        ) ** 2
        a = min(max(a, 0.0), 1.0)
        return 2 * 6371 * math.atan2(math.sqrt(a), math.sqrt(1 - a))

    best = min(sites, key=lambda s: (km(s), s["site_ord"]))
    return best["site_ord"], km(best)


def test_matches_brute_force(spark, sf001):
    sites = read_table(spark, sf001, "sites")
    rows = [r.asDict() for r in sites.collect()]
    rnd = random.Random(3)
    points = [(rnd.uniform(5, 25), rnd.uniform(100, 112)) for _ in range(300)]
    points += [(r["lat"], r["lon"]) for r in rows] + [(48.8566, 2.3522), (0.0, 0.0), (-33.9, 151.2)]
    df = spark.createDataFrame(points, "latitude double, longitude double")
    got = with_nearest_site(df, sites).collect()
    assert len(got) == len(points)
    for r in got:
        ord_, km = brute_force(r["latitude"], r["longitude"], rows)
        assert r["site_ord"] == ord_
        assert r["distance_km"] == pytest.approx(km, abs=1e-6)


def test_every_site_snaps_to_itself(spark, sf001):
    sites = read_table(spark, sf001, "sites")
    got = with_nearest_site(sites.select("site_ord", F.col("lat").alias("latitude"), F.col("lon").alias("longitude")).withColumnRenamed("site_ord", "own"), sites)
    for r in got.collect():
        assert r["site_ord"] == r["own"] and r["distance_km"] == 0.0


def test_tie_goes_to_lower_site_ord(spark):
    # Made-up sites for the test: two points equally far from the origin.
    sites = spark.createDataFrame([(1, "East", 0.0, 1.0), (0, "West", 0.0, -1.0)], "site_ord int, province string, lat double, lon double")
    r = with_nearest_site(spark.createDataFrame([(0.0, 0.0)], "latitude double, longitude double"), sites).first()
    assert r["site_ord"] == 0 and r["province"] == "West"
    assert r["distance_km"] == pytest.approx(111.195, abs=1e-3)


def test_non_finite_points_get_no_site(spark, sf001):
    sites = read_table(spark, sf001, "sites")
    df = spark.createDataFrame([(float("nan"), 105.0), (float("inf"), 105.0), (None, 105.0)], "latitude double, longitude double")
    for r in with_nearest_site(df, sites).collect():
        assert r["site_ord"] is None and r["province"] is None and r["distance_km"] is None


def test_distance_matrix_symmetric_with_zero_diagonal(spark, sf001):
    sites = read_table(spark, sf001, "sites")
    pairs = {(r["site_a"], r["site_b"]): r["distance_km"] for r in site_distance_pairs(sites).collect()}
    n = sites.count()
    assert len(pairs) == n * n
    for (a, b), d in pairs.items():
        assert d == pytest.approx(pairs[(b, a)], abs=1e-9)
        if a == b:
            assert d == 0.0


def test_plan_has_no_cross_join(spark, sf001):
    sites = read_table(spark, sf001, "sites")
    df = spark.createDataFrame([(10.0, 106.0)], "latitude double, longitude double")
    plan = with_nearest_site(df, sites)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
