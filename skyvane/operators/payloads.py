"""Stored provider responses: validation, newest per specification, expansion.

A payload row holds one response block: a half-open time axis
``[time_start, time_end)`` with step ``step_s`` (UTC epoch seconds), a UTC
offset, and one entry per catalog variable, bound by position.  Series
fill ``floats`` (or ``longs`` for integer-valued variables such as sunrise);
snapshots fill ``scalar``.  Expansion turns the arrays into rows with a
generator, so no payload is ever regrouped or collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyvane.functions.times import epoch_to_local, local_steps

SERIES_RESOLUTIONS = ["daily", "hourly", "minutely_15"]
CURRENT = "current"

# Columns that identify a fetch specification; null equals null in comparisons.
SPEC_COLUMNS = [
    "dataset",
    "latitude",
    "longitude",
    "resolution",
    "start_date",
    "end_date",
    "forecast_days",
    "past_days",
]

PROBLEMS = ["unknown_resolution", "too_few_variables", "bad_step", "length_mismatch"]


def catalog_by_resolution(catalog: DataFrame) -> DataFrame:
    """Per resolution: variable count and the variables ordered by position."""
    entry = F.struct("position", "variable", "is_int64")
    return catalog.groupBy("resolution").agg(
        F.count("*").cast("int").alias("n_catalog"),
        F.array_sort(F.collect_list(entry)).alias("catalog_vars"),
    )


def _with_catalog(payloads: DataFrame, catalog: DataFrame, variables: list[str] | None = None) -> DataFrame:
    cat = catalog_by_resolution(catalog)
    if variables is not None:
        wanted = F.array(*[F.lit(v) for v in variables])
        cat = cat.withColumn(
            "catalog_vars", F.filter("catalog_vars", lambda c: F.array_contains(wanted, c["variable"]))
        )
    return payloads.join(cat, "resolution", "left")


def step_count(time_start: Column, time_end: Column, step_s: Column) -> Column:
    """``ceil((end - start) / step)`` for a positive step, 0 for an empty axis, else null."""
    span = time_end - time_start
    return F.when(
        step_s > 0, F.when(span > 0, F.ceil(span / step_s)).otherwise(F.lit(0)).cast("long")
    )


def steps_of_day(day: Column) -> Column:
    """The full hours of a day, as 24 bits, at which an axis has a step.

    ``day`` counts from 1970.  The axis is given by the columns ``start`` and
    ``last``, its first and last step in local epoch seconds, and ``step_s``.
    """

    def bit(hour: int) -> Column:
        since = day * 86_400 + hour * 3600 - F.col("start")
        on_axis = (since >= 0) & (since <= F.col("last") - F.col("start")) & (since % F.col("step_s") == 0)
        return F.when(on_axis, 1 << hour).otherwise(0)

    return sum(map(bit, range(1, 24)), bit(0))


def axis_columns() -> list[Column]:
    """``step_s``, ``start`` and ``last`` of validated payloads, for ``steps_of_day``."""
    start = F.col("time_start") + F.col("utc_offset_s")
    return [F.col("step_s"), start.alias("start"), (start + (F.col("n_steps") - 1) * F.col("step_s")).alias("last")]


def days_of_axis() -> Column:
    """One row for each day from the first to the last step of an axis."""
    return F.explode(F.sequence(F.floor(F.col("start") / 86_400), F.floor(F.col("last") / 86_400)))


def _present_off_axis(n_steps: Column) -> Column:
    """True when some present series array has a length other than ``n_steps``."""
    return F.exists(
        F.col("variables"),
        lambda v: (v["floats"].isNotNull() & (F.size(v["floats"]) != n_steps))
        | (v["longs"].isNotNull() & (F.size(v["longs"]) != n_steps)),
    )


def with_validation(payloads: DataFrame, catalog: DataFrame, variables: list[str] | None = None) -> DataFrame:
    """Add ``problem`` (first match, null when valid), ``valid``, ``n_steps``, ``n_absent``.

    Also carries the catalog's ``n_catalog`` and ordered ``catalog_vars``.
    """
    p = _with_catalog(payloads, catalog, variables)
    is_current = F.col("resolution") == CURRENT
    series_steps = step_count(F.col("time_start"), F.col("time_end"), F.col("step_s"))
    problem = (
        F.when(F.col("n_catalog").isNull(), "unknown_resolution")
        .when(F.coalesce(F.size("variables"), F.lit(0)) < F.col("n_catalog"), "too_few_variables")
        .when(~is_current & (F.col("step_s") <= 0), "bad_step")
        .when(~is_current & _present_off_axis(series_steps), "length_mismatch")
    )
    absent = F.when(
        is_current,
        F.size(F.filter("variables", lambda v: v.isNull() | v["scalar"].isNull())),
    ).otherwise(
        F.size(F.filter("variables", lambda v: v.isNull() | (v["floats"].isNull() & v["longs"].isNull())))
    )
    return (
        p.withColumn("problem", problem)
        .withColumn("valid", F.col("problem").isNull())
        .withColumn("n_steps", F.when(is_current, F.lit(1).cast("long")).otherwise(series_steps))
        .withColumn("n_absent", absent.cast("int"))
    )


def validate_payloads(payloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per payload naming the first problem found."""
    return with_validation(payloads, catalog).select(
        "payload_id", "resolution", "valid", "problem", "n_steps", "n_absent"
    )


def newest_per_spec(payloads: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Newest payload per fetch specification (latest ``fetched_at``, then higher id), with its carried columns.

    ``max_by`` aggregates partially on the map side, so a specification
    refreshed every hour (the hot one) still ships one row per map task.
    """
    order = F.struct("fetched_at", "payload_id")
    carry = carry or []
    return payloads.groupBy(*SPEC_COLUMNS).agg(
        F.max_by(F.struct("payload_id", "fetched_at", *carry), order).alias("newest"),
        F.count("*").alias("n_payloads"),
    ).select(*SPEC_COLUMNS, "newest.payload_id", "newest.fetched_at", "n_payloads", *[f"newest.{c}" for c in carry])


def expand_valid_series(
    payloads: DataFrame,
    catalog: DataFrame,
    variables: list[str] | None = None,
    carry: list[str] | None = None,
) -> DataFrame:
    """One row per valid series payload, step and catalog variable.

    Columns: ``payload_id``, carried columns, ``step_index``, ``local_ts``,
    ``variable``, ``value`` (float widened, null if absent or NaN) and
    ``int_value`` (raw epoch seconds for integer-valued variables).
    ``variables`` restricts the catalog before expansion, so only the
    needed arrays are exploded.
    """
    p = with_validation(payloads, catalog, variables).where(
        F.col("valid") & F.col("resolution").isin(SERIES_RESOLUTIONS) & (F.col("n_steps") > 0)
    )
    return series_rows(p, carry or [])


def catalog_arrays(entries: Column) -> Column:
    """Per catalog variable its name and its values: ``longs`` if integer-valued, else ``floats``.

    ``entries`` holds the payload's arrays.  A snapshot's value is an array of one float.
    """
    is_current = F.col("resolution") == CURRENT

    def values(c: Column) -> Column:
        entry, as_long = F.get(entries, c["position"]), c["is_int64"] & ~is_current
        return F.struct(
            c["variable"].alias("variable"),
            F.when(is_current, F.array(entry["scalar"])).when(~as_long, entry["floats"]).alias("floats"),
            F.when(as_long, entry["longs"]).alias("longs"),
        )

    return F.transform("catalog_vars", values)


def values_at(step: str) -> list[Column]:
    """``value`` and ``int_value`` of one step, read from the arrays of ``catalog_arrays``."""
    value = F.nanvl(F.get("floats", step).cast("double"), F.lit(None).cast("double"))
    return [value.alias("value"), F.get("longs", step).alias("int_value")]


def axis_times() -> Column:
    """The local times of a payload's steps, of which there is at least one, as an array."""
    return local_steps(F.col("time_start"), F.col("utc_offset_s"), F.col("step_s"), F.col("n_steps"))


def series_rows(p: DataFrame, carry: list[str]) -> DataFrame:
    """Explode already validated series payloads (with ``catalog_vars`` and ``n_steps``).

    The times are made as one array and expanded, and values are read by
    position, so that a row costs neither calendar arithmetic nor a converted
    copy of an array.
    """
    per_var = p.select(
        "payload_id", *carry, "time_start", "step_s", "utc_offset_s", "n_steps",
        F.inline(catalog_arrays(F.col("variables"))),
    )
    exploded = per_var.select(
        "payload_id", *carry, "variable", "floats", "longs", F.posexplode(axis_times()).alias("step_index", "local_ts")
    )
    return exploded.select("payload_id", *carry, "step_index", "local_ts", "variable", *values_at("step_index"))


def expand_current(payloads: DataFrame, catalog: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per current-conditions payload and catalog variable."""
    carry = carry or []
    p = with_validation(payloads, catalog).where(
        (F.col("resolution") == CURRENT) & F.col("valid")
    )
    entries = F.transform(
        "catalog_vars",
        lambda c: F.struct(
            c["variable"].alias("variable"),
            F.nanvl(
                F.get(F.col("variables"), c["position"])["scalar"].cast("double"),
                F.lit(None).cast("double"),
            ).alias("value"),
        ),
    )
    return p.select(
        "payload_id",
        *carry,
        epoch_to_local(F.col("time_start"), F.col("utc_offset_s")).alias("local_ts"),
        F.inline(entries),
    )


def payload_local_bounds(payloads: DataFrame) -> DataFrame:
    """Local first and end time and step count of every payload."""
    return payloads.select(
        "payload_id",
        epoch_to_local(F.col("time_start"), F.col("utc_offset_s")).alias("local_start"),
        epoch_to_local(F.col("time_end"), F.col("utc_offset_s")).alias("local_end"),
        step_count(F.col("time_start"), F.col("time_end"), F.col("step_s")).alias("n_steps"),
    )
