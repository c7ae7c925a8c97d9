"""What a cache of provider responses would have answered, from the log of weather requests.

A response answers the same question for an hour; the first request after that fetches again.  So
each fetch names the next one: the first request for the question an hour or more after it.  Every
request gets a link to the request that would follow if it fetched.  The links are then doubled, so
that all fetches of a question are found in a number of rounds that is logarithmic in their number,
and no task has to walk along a question's whole log.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyvane.functions.geo import is_finite
from skyvane.operators.payloads import SPEC_COLUMNS
from skyvane.plans.weather import FRESH_FOR_S, plan_requests
from skyvane.streaming.common import fresh_run_dir

FRESH_US = FRESH_FOR_S * 1_000_000


def next_fetches(asked: DataFrame) -> DataFrame:
    """(request_id, next) for requests that are followed by another one an hour or more later.

    ``asked`` holds ``request_id``, ``question`` and ``at`` in microseconds.
    The next fetch is looked for among the requests of the following hour,
    and if none of them is late enough, it is the first one after that hour.
    Thus windows hold one hour of one question, or one row for each hour.
    """
    hour = F.floor(F.col("at") / FRESH_US)
    request = F.struct("at", "request_id")
    answers = asked.select("question", "at", hour.alias("hour"), request.alias("request"), F.lit(None).cast("long").alias("seeker"))
    seekers = asked.select("question", (F.col("at") + FRESH_US).alias("at"), (hour + 1).alias("hour"), F.lit(None).alias("request"), F.col("request_id").alias("seeker"))
    rows = answers.unionByName(seekers)
    # From the last request backwards; of one moment, seekers come after the requests they may find.
    backwards = Window.partitionBy("question", "hour").orderBy(F.desc("at"), F.col("seeker").isNotNull(), F.desc("request"))
    found = F.last("request", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0))
    within = rows.withColumn("found", found).where("seeker is not null")

    later = Window.partitionBy("question").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("question", "hour").agg(F.min("request").alias("first"))
    hours = hours.select("question", "hour", F.last("first", ignorenulls=True).over(later).alias("after"))
    linked = within.join(hours, ["question", "hour"])
    return linked.select(F.col("seeker").alias("request_id"), F.coalesce("found", "after")["request_id"].alias("next")).where("next is not null")


def fetching_requests(asked: DataFrame) -> DataFrame:
    """``request_id`` of all requests that reach the provider, when the cache starts empty.

    Each round is written to a folder of this run under ``spark.checkpoint.dir``.
    """
    spark = asked.sparkSession
    folder = fresh_run_dir(spark, "replay_response_cache")

    def written(rows: DataFrame, name: str) -> DataFrame:
        path = os.path.join(folder, name)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    first = asked.groupBy("question").agg(F.min(F.struct("at", "request_id")).alias("first"))
    links = written(next_fetches(asked), "links-0")
    found, turn = written(first.select("first.request_id"), "found-0"), 0
    while not links.isEmpty():
        turn += 1
        # `found` holds the first 2^turn fetches of every question, and a link leads over as many.
        reached = found.join(links, "request_id").select(F.col("next").alias("request_id"))
        further = links.select(F.col("request_id").alias("next"), F.col("next").alias("further"))
        found = written(found.unionByName(reached), f"found-{turn}")
        links = written(links.join(further, "next").select("request_id", F.col("further").alias("next")), f"links-{turn}")
    return found


def replay_response_cache(weather_requests: DataFrame, catalog: DataFrame, sites: DataFrame) -> DataFrame:
    """Per valid request: whether the one-hour cache answers it, whose fetch does, and how old that is.

    Requests come by ``received_at``, then ``request_id``.  A hit does not
    prolong the life of a response.
    """
    planned = plan_requests(weather_requests, catalog, sites).where(
        F.col("valid") & is_finite(F.col("latitude")) & is_finite(F.col("longitude"))
    )
    asked = planned.select("request_id", F.struct(*SPEC_COLUMNS).alias("question"), F.unix_micros("received_at").alias("at"))
    hour = F.floor(F.col("at") / FRESH_US)
    # Fetches are an hour apart, so an hour has one at most. It answers requests of its own hour and of the next.
    fetches = asked.join(fetching_requests(asked), "request_id").select("question", hour.alias("hour"), F.struct("at", "request_id").alias("fetch"))
    answering = (
        fetches.withColumn("late", F.explode(F.array(F.lit(0), F.lit(1))))
        .groupBy("question", (F.col("hour") + F.col("late")).alias("hour"))
        .agg(*[F.max(F.when(F.col("late") == late, F.col("fetch"))).alias(name) for late, name in enumerate(["own", "before"])])
    )
    fetch = F.when(F.col("own") <= F.struct("at", "request_id"), F.col("own")).otherwise(F.col("before"))
    return asked.withColumn("hour", hour).join(answering, ["question", "hour"]).withColumn("fetch", fetch).select(
        "request_id",
        (F.col("fetch.request_id") != F.col("request_id")).alias("hit"),
        F.col("fetch.request_id").alias("fetched_by"),
        F.floor((F.col("at") - F.col("fetch.at")) / 1_000_000).alias("age_s"),
    )
