"""Weather-series requests: fetch specifications, payload choice and expansion.

A raw request names a dataset, a resolution, a point and an optional date
range or day counts.  It becomes a fetch specification; the newest stored
response for that specification answers it, expanded to rows in local
time.  Each request gets one status, first match:

``invalid_resolution`` (not in the catalog; empty counts), ``invalid_parameter``
(a non-empty day count that is not an optional sign and ASCII digits after
trimming), ``no_payload``, ``malformed_payload`` (fewer variables than the
catalog, a non-positive step, or an array off the time axis), ``ok``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyvane.functions.geo import is_finite
from skyvane.functions.times import local_day
from skyvane.operators.payloads import (
    CURRENT,
    SERIES_RESOLUTIONS,
    SPEC_COLUMNS,
    axis_times,
    catalog_arrays,
    catalog_by_resolution,
    newest_per_spec,
    values_at,
    with_validation,
)
from skyvane.operators.requests import distinct_requests, with_coordinates
from skyvane.operators.sizing import collect_small

# Datasets the provider serves; any other requested name falls back to forecast.
DATASETS = ["forecast", "archive", "air_quality"]
DEFAULT_DATASET = "forecast"
DEFAULT_RESOLUTION = "hourly"
TIMEZONE = "Asia/Bangkok"
# A stored response answers requests for this long after it was fetched.
FRESH_FOR_S = 3600
# A payload that answers up to the square of this many requests is not copied.
COPY_SHARE = 4
# Tasks over which the requests of one specification are spread when they look for its payload.
SPREAD = 32

WEATHER_STATUSES = ["invalid_resolution", "invalid_parameter", "no_payload", "malformed_payload", "ok"]


def _day_count(raw: Column) -> tuple[Column, Column]:
    """(value, bad) for a raw day count: absent when null or empty, bad unless ``[+-]?digits``.

    Digits beyond the range of an integer read as its end.
    """
    text = F.trim(raw)
    given = raw.isNotNull() & (raw != "")
    readable = text.rlike(r"^[+-]?[0-9]+$")
    ends = F.when(text.startswith("-"), F.lit(-(2**31))).otherwise(F.lit(2**31 - 1)).cast("int")
    return F.when(given & readable, F.coalesce(text.try_cast("int"), ends)), given & ~readable


def plan_requests(weather_requests: DataFrame, catalog: DataFrame, sites: DataFrame) -> DataFrame:
    """Distinct weather requests as fetch specifications.

    Adds ``api_type`` (as asked, ``forecast`` when null), ``dataset`` (as
    used), ``resolution`` (``hourly`` when null), parsed coordinates, the
    date range when both ends are given, typed day counts, ``timezone``,
    the resolution's ``variables``, ``resolution_known``, ``bad_parameter``
    and ``valid``.
    """
    cat = catalog_by_resolution(catalog).select(
        "resolution", F.transform("catalog_vars", lambda c: c["variable"]).alias("variables")
    )
    req = with_coordinates(distinct_requests(weather_requests), sites)
    fd, fd_bad = _day_count(F.col("forecast_days"))
    pd_, pd_bad = _day_count(F.col("past_days"))
    both_dates = (
        F.col("start_date").isNotNull() & (F.col("start_date") != "")
        & F.col("end_date").isNotNull() & (F.col("end_date") != "")
    )
    planned = req.select(
        "request_id",
        "received_at",
        F.coalesce(F.col("api_type"), F.lit(DEFAULT_DATASET)).alias("api_type"),
        F.when(F.col("api_type").isin(DATASETS), F.col("api_type"))
        .otherwise(F.lit(DEFAULT_DATASET))
        .alias("dataset"),
        F.coalesce(F.col("resolution"), F.lit(DEFAULT_RESOLUTION)).alias("resolution"),
        "latitude",
        "longitude",
        F.when(both_dates, F.col("start_date")).alias("start_date"),
        F.when(both_dates, F.col("end_date")).alias("end_date"),
        fd.alias("forecast_days_raw"),
        pd_.alias("past_days_raw"),
        (fd_bad | pd_bad).alias("bad_parameter"),
        F.col("fields").alias("fields_raw"),
    )
    planned = planned.join(cat, "resolution", "left")
    known = F.col("variables").isNotNull()
    valid = known & ~F.col("bad_parameter")
    return planned.select(
        "request_id",
        "received_at",
        "api_type",
        "dataset",
        "latitude",
        "longitude",
        "resolution",
        "start_date",
        "end_date",
        F.when(valid, F.col("forecast_days_raw")).alias("forecast_days"),
        F.when(valid, F.col("past_days_raw")).alias("past_days"),
        F.lit(TIMEZONE).alias("timezone"),
        F.when(valid, F.col("variables")).alias("variables"),
        known.alias("resolution_known"),
        "bad_parameter",
        valid.alias("valid"),
        "fields_raw",
    )


def chosen_payloads(payloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Newest payload per specification with its validation outcome."""
    newest = newest_per_spec(payloads).select(*SPEC_COLUMNS, "payload_id")
    checked = with_validation(payloads, catalog).select("payload_id", "problem", "n_steps")
    return newest.join(checked, "payload_id")


def _spec_join(left: DataFrame, right: DataFrame, how: str, keys: list[str] = SPEC_COLUMNS) -> DataFrame:
    """Join on every specification column with null equal to null."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in keys]
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in keys])


def _status() -> Column:
    """The outcome of a planned request that was joined to its payload's ``payload_id`` and ``problem``."""
    return (
        F.when(~F.col("resolution_known"), "invalid_resolution")
        .when(F.col("bad_parameter"), "invalid_parameter")
        .when(F.col("payload_id").isNull(), "no_payload")
        .when(F.col("problem").isNotNull(), "malformed_payload")
        .otherwise("ok")
    )


def request_outcomes(
    weather_requests: DataFrame, payloads: DataFrame, catalog: DataFrame, sites: DataFrame
) -> DataFrame:
    """Planned requests joined to their chosen payload, with ``status``.

    Only valid requests take part in the specification join; the others
    keep their status and a null payload.
    """
    planned = plan_requests(weather_requests, catalog, sites)
    chosen = chosen_payloads(payloads, catalog)
    joined = _spec_join(planned, chosen, "left")
    return joined.withColumn("status", _status()).withColumn(
        "payload_id", F.when(F.col("valid"), F.col("payload_id"))
    )


def requested_fields(fields_raw: Column, variables: Column, known: Column) -> Column:
    """Fields echoed back: raw text split on commas (untrimmed), else all variables."""
    given = fields_raw.isNotNull() & (fields_raw != "")
    return F.when(known, F.when(given, F.split(fields_raw, ",")).otherwise(variables))


def weather_request_status(
    weather_requests: DataFrame, payloads: DataFrame, catalog: DataFrame, sites: DataFrame
) -> DataFrame:
    """One status row per request with the dataset, resolution and payload used."""
    out = request_outcomes(weather_requests, payloads, catalog, sites)
    cat_vars = catalog_by_resolution(catalog).select(
        "resolution", F.transform("catalog_vars", lambda c: c["variable"]).alias("all_vars")
    )
    out = out.join(cat_vars, "resolution", "left")
    return out.select(
        "request_id",
        "status",
        "api_type",
        "dataset",
        "resolution",
        "latitude",
        "longitude",
        requested_fields(F.col("fields_raw"), F.col("all_vars"), F.col("resolution_known")).alias("fields"),
        "payload_id",
    )


def answered_requests(
    weather_requests: DataFrame,
    payloads: DataFrame,
    catalog: DataFrame,
    sites: DataFrame,
    resolution: str | None = None,
    longest_first: bool = False,
) -> DataFrame:
    """One row per request: its plan, its ``status``, and the arrays of the payload that answers it.

    Adds ``time_start``, ``step_s``, ``utc_offset_s``, ``n_steps``,
    ``catalog_vars`` and ``entries`` (the payload's arrays).  With
    ``resolution``, only requests and payloads of that resolution are read.

    A third of all requests may share one payload.  A payload that answers n
    requests is copied about ``sqrt(n) / COPY_SHARE`` times, and its requests are
    dealt over the copies, so neither writing the copies nor answering from
    one of them grows faster than the square root of n.  The arrays are read
    once, and only for payloads that some request needs.

    With ``longest_first``, the requests of each partition come in order of the
    number of steps that answer them, those without an answer last.  The arrays
    of all payloads are then read once more, to tell which payloads are valid.
    """
    planned = plan_requests(weather_requests, catalog, sites)
    if resolution:
        planned, payloads = (t.where(F.col("resolution") == resolution) for t in (planned, payloads))
    demand = planned.where("valid").groupBy(*SPEC_COLUMNS).agg(
        F.ceil(F.sqrt(F.count("*")) / COPY_SHARE).alias("copies")
    )
    if longest_first:
        steps = F.when(F.col("valid"), F.col("n_steps"))
        ranked = with_validation(payloads, catalog).withColumn("rank", -F.coalesce(steps, F.lit(0)))
    else:
        ranked = payloads.withColumn("rank", F.lit(0))
    newest = newest_per_spec(ranked, ["rank"])
    needed = _spec_join(newest.select(*SPEC_COLUMNS, "payload_id", "rank"), demand, "inner")
    # A third of all requests may have one specification. Its narrow row is repeated, so that no task gets them all.
    spread = F.xxhash64("request_id")
    repeated = needed.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))))
    dealt = planned.withColumn("part", F.pmod(spread, F.lit(SPREAD)))
    matched = _spec_join(dealt, repeated, "left", [*SPEC_COLUMNS, "part"]).drop("part")
    matched = matched.withColumn("payload_id", F.when(F.col("valid"), F.col("payload_id")))
    # Requests without a payload share no copies; their own hash spreads them.
    matched = matched.withColumn("copy", F.coalesce(F.pmod(spread, F.when(F.col("valid"), F.col("copies"))), spread))
    matched = matched.withColumn("rank", F.coalesce(F.when(F.col("valid"), F.col("rank")), F.lit(0)))

    copied = (
        with_validation(payloads.join(needed.select("payload_id", "copies", "rank"), "payload_id"), catalog)
        .withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
        .select(
            "rank", "payload_id", "copy", "problem", "time_start", "step_s", "utc_offset_s", "n_steps", "catalog_vars",
            F.col("variables").alias("entries"),
        )
    )
    # An explicit number keeps adaptive execution from merging tasks that are small only until they expand.
    tasks = int(planned.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A merge join leaves the requests in the order of its keys.
    key = ["rank", "payload_id", "copy"]
    return (
        matched.drop("copies")
        .repartition(tasks, *key)
        .join(copied.repartition(tasks, *key).hint("merge"), key, "left")
        .drop("rank")
        .withColumn("status", _status())
    )


SERIES_COLUMNS = ["request_id", "status", "dataset", "resolution", "local_ts", "variable", "value", "int_value"]


def _series(answered: DataFrame) -> DataFrame:
    """Expands answered requests to steps and variables; one row without a step where there are none."""
    arrays = F.when((F.col("status") == "ok") & (F.col("n_steps") > 0), catalog_arrays(F.col("entries")))
    per_variable = answered.select(
        "request_id", "status", "dataset", "resolution", "time_start", "step_s", "utc_offset_s", "n_steps",
        F.inline_outer(arrays),
    )
    steps = per_variable.select(
        "request_id", "status", "dataset", "resolution", "variable", "floats", "longs",
        F.posexplode_outer(F.when(F.col("variable").isNotNull(), axis_times())).alias("step", "local_ts"),
    )
    return steps.select("request_id", "status", "dataset", "resolution", "local_ts", "variable", *values_at("step"))


def weather_series(
    weather_requests: DataFrame, payloads: DataFrame, catalog: DataFrame, sites: DataFrame
) -> DataFrame:
    """Rows per request, time step and variable; one null-step row for other outcomes.

    Requests meet their payload before it is expanded, so the (large)
    expanded rows never take part in a join or a shuffle.
    """
    return _series(answered_requests(weather_requests, payloads, catalog, sites))


def select_fields(weather_requests: DataFrame, payloads: DataFrame, catalog: DataFrame, sites: DataFrame) -> DataFrame:
    """The answered series rows whose variable the request listed in ``fields``.

    A request with null, empty or ``all`` fields keeps every row; tokens are
    trimmed and compared case-sensitively; unknown tokens are ignored.  Other
    variables are left out before the arrays are expanded.
    """
    fields = F.col("fields_raw")
    keep_all = fields.isNull() | fields.isin("", "all")
    answered = answered_requests(weather_requests, payloads, catalog, sites).where("status = 'ok'")
    tokens = F.transform(F.split(fields, ","), lambda t: F.trim(t))
    listed = F.filter("catalog_vars", lambda c: keep_all | F.array_contains(tokens, c["variable"]))
    return _series(answered.withColumn("catalog_vars", listed)).where("variable is not null").select(
        "request_id", "dataset", "resolution", "local_ts", "variable", "value", "int_value"
    )


def plan_fetches(
    weather_requests: DataFrame, payloads: DataFrame, catalog: DataFrame, sites: DataFrame
) -> DataFrame:
    """Specifications that requests need fetched: no stored response under an hour old.

    A request is served when some payload of its specification has
    ``0 <= received_at - fetched_at < 3600`` s.  This is an interval join on
    the specification plus a time band; it is written as an equi-join on
    the specification and the fetch hour (and the hour before), so each
    request meets at most two hours' worth of payloads for its
    specification instead of all of them.
    """
    planned = plan_requests(weather_requests, catalog, sites).where(
        F.col("valid") & is_finite(F.col("latitude")) & is_finite(F.col("longitude"))
    )
    req_hour = F.floor(F.unix_seconds(F.col("received_at")) / FRESH_FOR_S)
    reqs = planned.select(
        "request_id", "received_at", *SPEC_COLUMNS, F.explode(F.array(req_hour, req_hour - 1)).alias("_hour")
    )
    fetched = payloads.select(
        *SPEC_COLUMNS,
        F.col("fetched_at"),
        F.floor(F.unix_seconds(F.col("fetched_at")) / FRESH_FOR_S).alias("_hour"),
    )
    r = fetched.select(*[F.col(c).alias(f"_r_{c}") for c in SPEC_COLUMNS], "fetched_at", F.col("_hour").alias("_r_hour"))
    age = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("fetched_at"))
    cond = [reqs[c].eqNullSafe(r[f"_r_{c}"]) for c in SPEC_COLUMNS] + [
        reqs["_hour"] == r["_r_hour"],
        age >= 0,
        age < FRESH_FOR_S * 1_000_000,
    ]
    served = reqs.join(r, cond, "left_semi").select("request_id").distinct()
    needing = planned.join(served, "request_id", "left_anti")
    return needing.groupBy(*SPEC_COLUMNS).agg(
        F.count("*").alias("n_requests"), F.min("received_at").alias("first_needed_at")
    )


def weather_request_mix(
    weather_requests: DataFrame, payloads: DataFrame, catalog: DataFrame, sites: DataFrame
) -> DataFrame:
    """Requests per local arrival day, dataset used, resolution and outcome."""
    out = request_outcomes(weather_requests, payloads, catalog, sites)
    return out.groupBy(
        local_day(F.col("received_at")).alias("day"), "dataset", "resolution", "status"
    ).agg(F.count("*").alias("n_requests"))


def payload_reuse(
    weather_requests: DataFrame, payloads: DataFrame, catalog: DataFrame, sites: DataFrame
) -> DataFrame:
    """How many requests each chosen payload answers, and over what period."""
    out = request_outcomes(weather_requests, payloads, catalog, sites).where(
        F.col("status").isin("ok", "malformed_payload")
    )
    return out.groupBy("payload_id").agg(
        F.count("*").alias("n_requests"),
        F.min("received_at").alias("first_request_at"),
        F.max("received_at").alias("last_request_at"),
    )


def api_type_fallback_report(weather_requests: DataFrame) -> DataFrame:
    """Requested dataset names that fell back to forecast, with counts and first/last seen."""
    req = distinct_requests(weather_requests)
    fell_back = req.where(~F.col("api_type").isin(DATASETS) | F.col("api_type").isNull())
    return fell_back.groupBy("api_type").agg(
        F.count("*").alias("n_requests"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )


def plan_weather_requests(weather_requests: DataFrame, catalog: DataFrame, sites: DataFrame) -> DataFrame:
    """The fetch specification of every distinct weather request."""
    return plan_requests(weather_requests, catalog, sites).select(
        "request_id",
        "dataset",
        "latitude",
        "longitude",
        "resolution",
        "start_date",
        "end_date",
        "forecast_days",
        "past_days",
        "timezone",
        "variables",
        "valid",
    )


def _catalog_variables(catalog: DataFrame, resolution: str) -> list[tuple[int, str, bool]]:
    """The resolution's (position, variable, is_int64), which define wide column names.

    Column names must be known when the plan is built, so the small catalog
    is read here, like the values of a pivot.
    """
    rows = collect_small(
        catalog.where(F.col("resolution") == resolution).select("position", "variable", "is_int64").orderBy("position"),
        10_000,
        "variable catalog",
    )
    return [(r["position"], r["variable"], bool(r["is_int64"])) for r in rows]


def _wide_array(pos: int, is_int64: bool, n: Column) -> Column:
    """One variable's values as a full-length array (nulls when absent, NaN as null)."""
    entry = F.get(F.col("entries"), F.lit(pos))
    if is_int64:
        return F.coalesce(entry["longs"], F.array_repeat(F.lit(None).cast("long"), n))
    doubles = F.coalesce(entry["floats"].cast("array<double>"), F.array_repeat(F.lit(None).cast("double"), n))
    return F.transform(doubles, lambda x: F.nanvl(x, F.lit(None).cast("double")))


def _snapshot_value(pos: int) -> Column:
    """One variable's value in a current-conditions payload (null when absent or NaN)."""
    return F.nanvl(F.get(F.col("entries"), F.lit(pos))["scalar"].cast("double"), F.lit(None).cast("double"))


def wide_series(
    weather_requests: DataFrame,
    payloads: DataFrame,
    catalog: DataFrame,
    sites: DataFrame,
    resolution: str,
) -> DataFrame:
    """Ok requests of one series resolution: a row per step, a column per variable.

    The arrays are read position by position into one row per step (no regrouping).
    """
    spec = _catalog_variables(catalog, resolution)
    chosen = answered_requests(weather_requests, payloads, catalog, sites, resolution).where("status = 'ok' and n_steps > 0")
    n = F.col("n_steps").cast("int")
    columns = [F.sequence(F.lit(0), n - 1)] + [_wide_array(p, b, n) for p, _, b in spec]
    # arrays_zip turns the per-variable arrays into one struct per step; inline
    # then emits the steps without copying the payload into every row.
    rows = chosen.select("request_id", "time_start", "step_s", "utc_offset_s", F.inline(F.arrays_zip(*columns)))
    rows = rows.toDF("request_id", "time_start", "step_s", "utc_offset_s", "i", *[v for _, v, _ in spec])
    local_ts = F.timestamp_add(
        "SECOND",
        F.col("time_start") + F.col("i").cast("long") * F.col("step_s") + F.col("utc_offset_s"),
        F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"),
    )
    return rows.select("request_id", local_ts.alias("local_ts"), *[F.col(v) for _, v, _ in spec])


def current_conditions_wide(
    weather_requests: DataFrame, payloads: DataFrame, catalog: DataFrame, sites: DataFrame
) -> DataFrame:
    """Ok current-conditions requests: one row, a column per catalog variable."""
    spec = _catalog_variables(catalog, CURRENT)
    chosen = answered_requests(weather_requests, payloads, catalog, sites, CURRENT).where("status = 'ok'")
    cols = [_snapshot_value(p).alias(v) for p, v, _ in spec]
    rows = chosen.select(
        "request_id",
        F.timestamp_add(
            "SECOND", F.col("time_start") + F.col("utc_offset_s"), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
        ).alias("local_ts"),
        *cols,
    )
    return rows


def _record_meta() -> Column:
    finite = lambda c: F.when(is_finite(F.col(c)), F.col(c)).alias(c)  # NaN/inf have no JSON form
    return F.struct(
        finite("latitude"),
        finite("longitude"),
        F.col("api_type").alias("api_used"),
        F.col("resolution").alias("interval"),
        F.col("fields").alias("client_requested_fields"),
    )


def export_weather_records(
    weather_requests: DataFrame, payloads: DataFrame, catalog: DataFrame, sites: DataFrame
) -> DataFrame:
    """Each weather request's answer as the service's JSON record.

    ``ok``: ``{status: success, data: [...], meta}``, with ``data`` in time
    order, one object per step holding ``date`` and every catalog variable
    in catalog order (nulls written, never NaN).  Otherwise
    ``{status: error, reason: <status>}``.  The records are zipped from the
    payload's arrays, so no rows are regrouped.

    Long records come first in each partition.  Parquet's writer goes by the
    records it has seen when it decides how many more to take before it looks at
    its memory: after many short ones it would hold thousands of long ones.
    """
    answered = answered_requests(weather_requests, payloads, catalog, sites, longest_first=True).withColumn(
        "fields", requested_fields(F.col("fields_raw"), F.col("variables"), F.col("resolution_known"))
    )
    opts = {"ignoreNullFields": "false"}
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    first = F.col("time_start") + F.col("utc_offset_s")
    n = F.col("n_steps").cast("int")
    record = F.when(
        F.col("status") != "ok", F.to_json(F.struct(F.lit("error").alias("status"), F.col("status").alias("reason")), opts)
    )
    for resolution in [*SERIES_RESOLUTIONS, CURRENT]:
        spec = _catalog_variables(catalog, resolution)
        if resolution == CURRENT:
            date = F.timestamp_add("SECOND", first, epoch).cast("string")
            data = F.array(F.struct(date.alias("date"), *[_snapshot_value(p).alias(v) for p, v, _ in spec]))
        else:
            dates = F.transform(
                F.sequence(F.lit(0), n - 1),
                lambda i: F.timestamp_add("SECOND", first + i.cast("long") * F.col("step_s"), epoch).cast("string"),
            )
            arrays = [dates.alias("date")] + [_wide_array(p, b, n).alias(v) for p, v, b in spec]
            data = F.when(n > 0, F.arrays_zip(*arrays)).otherwise(F.array())
        success = F.struct(F.lit("success").alias("status"), data.alias("data"), _record_meta().alias("meta"))
        record = record.when(F.col("resolution") == resolution, F.to_json(success, opts))
    return answered.select("request_id", record.alias("record"))


def payload_freshness(payloads: DataFrame, as_of=None) -> DataFrame:
    """Age of the newest stored response per specification at ``as_of``.

    ``as_of`` defaults to the latest ``fetched_at`` (a scalar subquery), and
    only responses fetched by then count.  Fresh means under an hour old.
    """
    moment = F.lit(as_of).cast("timestamp") if as_of is not None else payloads.select(F.max("fetched_at")).scalar()
    seen = payloads.where(F.col("fetched_at") <= moment)
    newest = newest_per_spec(seen)
    age = F.floor((F.unix_micros(moment) - F.unix_micros(F.col("fetched_at"))) / 1_000_000).cast("long")
    return newest.select(
        *SPEC_COLUMNS, "payload_id", age.alias("age_s"), (age < FRESH_FOR_S).alias("fresh")
    )
