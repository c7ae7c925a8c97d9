"""Which days still have to be fetched from the archive before every published prediction can be scored.

A day is a number with one bit for each hour.  The hours that a response covers follow from the
bounds of its time axis, so its arrays are never expanded: a response of a week gives seven rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyvane.operators.payloads import axis_columns, days_of_axis, steps_of_day, with_validation
from skyvane.plans.operations import keyed_run_rows

WHOLE_DAY = 2**24 - 1


def covered_hours(archive_payloads: DataFrame, catalog: DataFrame, sites: DataFrame) -> DataFrame:
    """(province, day, covered): per site and local day, the hours that valid hourly archive responses cover.

    ``day`` counts from 1970.  A response belongs to a site if it is for exactly the site's point.
    """
    hourly = archive_payloads.where("dataset = 'archive' and resolution = 'hourly'")
    at_site = hourly.join(sites.select("province", F.col("lat").alias("latitude"), F.col("lon").alias("longitude")), ["latitude", "longitude"])
    axes = with_validation(at_site, catalog).where("valid and n_steps > 0").select("province", *axis_columns())
    days = axes.withColumn("day", days_of_axis())
    return days.groupBy("province", "day").agg(F.bit_or(steps_of_day(F.col("day"))).alias("covered"))


def plan_archive_backfill(
    run_predictions: DataFrame, training_runs: DataFrame, archive_payloads: DataFrame, catalog: DataFrame, sites: DataFrame
) -> DataFrame:
    """The longest ranges of days to fetch: days with published predictions and an hour that nothing covers.

    One row per site and range, with the number of its days and of its
    published hours that cannot be scored yet.  Hours that were fetched and
    hold no value are covered, since fetching them again would not help.
    """
    published = keyed_run_rows(run_predictions, training_runs, sites).where("reason is null")
    day = F.datediff(F.col("target_ts").cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    needed = published.groupBy("province", day.alias("day")).agg(F.bit_or(F.expr("shiftleft(1, hour(target_ts))")).alias("published"))
    days = needed.join(covered_hours(archive_payloads, catalog, sites), ["province", "day"], "left")
    covered = F.coalesce(F.col("covered"), F.lit(0))
    open_days = days.where(covered != WHOLE_DAY).withColumn("unscored", F.bit_count(F.col("published").bitwiseAND(F.bitwise_not(covered))))
    # Within a range, days and their numbers grow alike. A site has one row for each open day.
    number = F.row_number().over(Window.partitionBy("province").orderBy("day"))
    ranges = open_days.withColumn("range", F.col("day") - number).groupBy("province", "range").agg(
        F.min("day").alias("first"), F.max("day").alias("last"), F.count("*").cast("int").alias("n_days"), F.sum("unscored").alias("n_unscored")
    )
    text = lambda day: F.date_from_unix_date(F.col(day).cast("int")).cast("string")
    return ranges.join(sites, "province").select(
        "site_ord", "province", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"),
        text("first").alias("start_date"), text("last").alias("end_date"), "n_days", "n_unscored",
    )
