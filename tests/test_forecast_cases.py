"""Forecast lookups on hand-written cases: outcomes, first rows, absent columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from skyvane.plans.forecast import classify_forecast_requests, export_forecast_records, forecast_at
from tests import builders as b


def _by_id(df):
    return {r["request_id"]: r for r in df.collect()}


def test_outcome_precedence(spark):
    preds = b.predictions(
        spark,
        [(1, "Beta", "2026-04-22 07:00:00", {"temperature_2m_GBT": 25.0}),
         (2, "Alpha", "2026-04-22 07:00:00", {"temperature_2m_GBT": 30.0})],
    )
    reqs = b.requests(
        spark,
        [
            (1, "21.0", "105.8", "22-04-2026", "7h30", None),  # ok
            (2, "nan", "105.8", None, None, None),  # invalid_coordinate beats missing_parameter
            (3, "21.0", "105.8", "", "7", None),  # missing_parameter (empty date)
            (4, "21.0", "105.8", "2026-04-22", None, None),  # missing_parameter (null hour)
            (5, "21.0", "105.8", "31-02-2026", "7", None),  # invalid_datetime
            (6, "21.0", "105.8", "2026-04-22", "", None),  # invalid_datetime (empty hour)
            (7, "21.0", "105.8", "2026-04-22", "8", None),  # not_found
            (8, "abc", None, "2026-04-22", "07", "all"),  # both default -> Alpha, ok
            (1, "21.0", "105.8", "22-04-2026", "7h30", None),  # re-delivered copy
        ],
    )
    out = _by_id(forecast_at(reqs, b.sites(spark), preds))
    assert len(out) == 8
    status = {k: v["status"] for k, v in out.items()}
    assert status == {1: "ok", 2: "invalid_coordinate", 3: "missing_parameter", 4: "missing_parameter",
                      5: "invalid_datetime", 6: "invalid_datetime", 7: "not_found", 8: "ok"}
    assert out[1]["province"] == "Beta" and out[1]["temperature_2m"]["GBT"] == 25.0
    assert out[1]["target_ts"] == dt.datetime(2026, 4, 22, 7)
    assert out[8]["province"] == "Alpha" and out[8]["latitude"] == 10.0 and out[8]["distance_km"] == 0.0
    assert out[2]["province"] is None and out[2]["distance_km"] is None
    assert out[3]["province"] == "Beta"
    assert out[7]["temperature_2m"]["GBT"] is None
    assert out[1]["fields"] == "all" and out[8]["fields"] == "all"


def test_empty_prediction_table_is_not_ready(spark):
    preds = b.predictions(spark, [(1, None, "2026-04-22 07:00:00", {}), (2, "Beta", "bad", {})])
    reqs = b.requests(spark, [(1, "21.0", "105.8", "22-04-2026", "7", None), (2, "21.0", "105.8", "x", "7", None)])
    status = {r["request_id"]: r["status"] for r in classify_forecast_requests(reqs, b.sites(spark), preds).collect()}
    assert status == {1: "not_ready", 2: "invalid_datetime"}


def test_absent_model_column_gives_null_leaf(spark):
    raw = b.predictions(spark, [(1, "Beta", "2026-04-22 07:00:00", {"temperature_2m_GBT": 25.0})]).drop("precipitation_GBT")
    reqs = b.requests(spark, [(1, "21.0", "105.8", "2026-04-22", "7", None)])
    r = forecast_at(reqs, b.sites(spark), raw).first()
    assert r["status"] == "ok" and r["precipitation"]["GBT"] is None


def test_export_writes_nulls_and_no_nan(spark):
    import json

    preds = b.predictions(spark, [(1, "Beta", "2026-04-22 07:00:00", {"temperature_2m_GBT": 25.0})])
    reqs = b.requests(spark, [(1, "21.0", "105.8", "2026-04-22", "7", "a,b"), (2, "inf", "105.8", "x", "7", None)])
    recs = {r["request_id"]: json.loads(r["record"]) for r in export_forecast_records(forecast_at(reqs, b.sites(spark), preds)).collect()}
    assert list(recs[1]) == ["status", "data", "meta"]
    assert recs[1]["data"]["datetime"] == "2026-04-22 07:00:00"
    assert recs[1]["data"]["temperature_2m"] == {"Random_Forest": None, "Linear_Regression": None, "GBT": 25.0}
    assert recs[1]["meta"]["fields_requested"] == "a,b"
    assert list(recs[2]) == ["status", "meta"] and recs[2]["meta"]["latitude"] is None
    assert recs[2]["meta"]["province_matched"] is None


def test_one_row_per_request_on_shared_tables(spark, sf001):
    from skyvane import jobs

    df = jobs.forecast_at(spark, sf001)
    assert df.count() == df.select("request_id").distinct().count()
    assert df.where(F.col("status") == "ok").where(F.col("province").isNull()).count() == 0
