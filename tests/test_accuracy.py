"""Model scoring against observations on built archive responses and predictions."""

from __future__ import annotations

import datetime as dt

from skyvane.plans.accuracy import model_accuracy, model_skill_ranking
from tests import builders as b

START = 1776790800  # 2026-04-22 00:00 at UTC+7
HOUR = 3600
N = 30


def _tables(spark):
    observed = [20.0 + i % 5 for i in range(N)]
    rain = [0.5] * N
    archive = b.payload(1, "hourly", START, START + N * HOUR, HOUR, [(None, observed, None), (None, rain, None)],
                        dataset="archive")
    preds = []
    for i in range(N):
        ts = (dt.datetime(2026, 4, 22) + dt.timedelta(hours=i)).strftime("%Y-%m-%d %H:%M:%S")
        values = {
            "temperature_2m_Random_Forest": observed[i] + 1,
            "temperature_2m_Linear_Regression": observed[i] - 1,  # same MAE as the forest: the forest wins the tie
            "temperature_2m_GBT": observed[i] + 2,
        }
        if i < 10:  # too few precipitation pairs to rank
            values["precipitation_GBT"] = 0.0
        preds.append((i, "Alpha", ts, values))
    return b.predictions(spark, preds), b.payloads(spark, [archive]), b.catalog(spark), b.sites(spark)


def test_skill_ranking_needs_enough_pairs_and_breaks_ties_in_model_order(spark):
    got = [tuple(r) for r in model_skill_ranking(*_tables(spark)).collect()]
    assert got == [("Alpha", "temperature_2m", "Random_Forest", 1.0, 3)]


def test_accuracy_counts_every_model(spark):
    preds, pays, cat, sites = _tables(spark)
    got = {(r["variable"], r["model"]): r for r in model_accuracy(spark, preds, pays, cat, sites).collect()}
    assert len(got) == 12
    assert got[("temperature_2m", "GBT")]["n_pairs"] == N and got[("temperature_2m", "GBT")]["bias"] == 2.0
    assert got[("temperature_2m", "Linear_Regression")]["bias"] == -1.0
    assert got[("precipitation", "GBT")]["n_pairs"] == 10 and got[("precipitation", "GBT")]["mae"] == 0.5
    assert got[("wind_speed_10m", "GBT")]["n_pairs"] == 0 and got[("wind_speed_10m", "GBT")]["mae"] is None
