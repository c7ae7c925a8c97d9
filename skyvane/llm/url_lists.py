"""Filtering of web captures by host lists that change over time.

Dated list entries become intervals in which a host is listed. An as-of join then judges each
capture by the entries that were active when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: str) -> Column:
    """The lower-case host of a URL column, without user, port and final dot; null if there is none."""
    host = F.regexp_extract(F.lower(F.trim(F.col(url))), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+?)\.?(?:[:/?#]|$)", 1)
    return F.when(host != "", host)


def listed_intervals(entries: DataFrame) -> DataFrame:
    """(host, list, valid_from, valid_to) from entries (host, list, changed_at, listed).

    An entry holds until the next one of the same host and list; the last one holds for ever, with
    a null `valid_to`. Of entries at the same time a listing wins. Entries without host or time are
    left out. Hosts are compared in lower case.
    """
    entries = entries.filter("host is not null and changed_at is not null").groupBy(
        F.lower("host").alias("host"), "list", F.col("changed_at").alias("valid_from")
    ).agg(F.max(F.coalesce("listed", F.lit(False))).alias("listed"))
    following = Window.partitionBy("host", "list").orderBy("valid_from")
    return entries.withColumn("valid_to", F.lead("valid_from").over(following)).filter("listed").drop("listed")


def judged_captures(captures: DataFrame, entries: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """The rows of `captures` with `blocked`, `blocked_by` and `lists`.

    A capture is blocked if its host or a domain above it was listed when it was fetched, from
    `valid_from` on and before `valid_to`. `blocked_by` is the longest such host and `lists` are the
    sorted names of all lists that hold any. Captures without a host or a time are never blocked.
    Repeated rows stay; columns of these three names are replaced.

    Captures of one host and time are judged once. Listed hosts are few against captures, and the
    join splits a host with very many captures (`spark.sql.adaptive.skewJoin.enabled`).
    """
    captures = captures.drop("blocked", "blocked_by", "lists")
    host, time = "capture host", "capture time"
    seen = captures.select(host_of(url_col).alias(host), F.col(time_col).alias(time)).dropna().distinct()
    labels = F.split(host, r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    active = (F.col(time) >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col(time) < F.col("valid_to")))
    hits = seen.withColumn("host", F.explode(above)).join(listed_intervals(entries), "host").filter(active)
    judged = hits.groupBy(F.col(host).alias("hit host"), F.col(time).alias("hit time")).agg(
        F.max_by("host", F.length("host")).alias("blocked_by"), F.array_sort(F.collect_set("list")).alias("lists")
    )
    same = (host_of(url_col) == F.col("hit host")) & (F.col(time_col) == F.col("hit time"))
    return captures.join(judged, same, "left").select(
        *(captures[c] for c in captures.columns),
        F.col("blocked_by").isNotNull().alias("blocked"),
        "blocked_by",
        F.coalesce("lists", F.array().cast("array<string>")).alias("lists"),
    )
