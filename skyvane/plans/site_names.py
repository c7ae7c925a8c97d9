"""Prediction rows whose site name matches no site, and the site that each name most likely means."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyvane.functions.times import parse_prediction_hour
from skyvane.operators.geo import MAX_SITES
from skyvane.operators.sizing import collect_small


def plain_name(name: str) -> str:
    """A name in composed Unicode form and lower case, with single spaces between its words."""
    return " ".join(unicodedata.normalize("NFC", name).lower().split())


def _plain_names(name: str) -> Column:
    @F.pandas_udf("string")
    def plain(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for names in batches:
            yield names.map(plain_name, na_action="ignore")

    return plain(F.col(name))


def _nearest_names(name: Column, sites: list[tuple[int, str, str]]) -> Column:
    """(distance, sites): the fewest edits that lead from a plain name to a site's, and the sites that far away."""
    known = F.array(*[F.struct(F.lit(o).alias("site_ord"), F.lit(s).alias("site"), F.lit(p).alias("plain")) for o, s, p in sites])
    start = F.lit(None).cast("struct<distance:int,sites:array<struct<site_ord:int,site:string>>>")

    def nearer(best: Column, site: Column) -> Column:
        distance, one = F.levenshtein(name, site["plain"]), F.array(F.struct(site["site_ord"].alias("site_ord"), site["site"].alias("site")))
        found = lambda which: F.struct(distance.alias("distance"), which.alias("sites"))
        return (
            F.when(best.isNull() | (distance < best["distance"]), found(one))
            .when(distance == best["distance"], found(F.concat(best["sites"], one)))
            .otherwise(best)
        )

    return F.aggregate(known, start, nearer)


def repair_site_names(predictions: DataFrame, run_predictions: DataFrame, sites: DataFrame, max_edits: int = 2) -> DataFrame:
    """Per table and site name that no site has, the site meant and the hours that a repair would add.

    Names are compared without regard to case, white space and Unicode form.
    A name more than ``max_edits`` edits from every site, or equally near to
    several, gets no site.  An hour counts as added if the table has no row
    for it under the site's own name.  Each name is compared once, however
    many rows have it.
    """
    named = sites.where(F.col("province").isNotNull()).select("site_ord", "province").orderBy("site_ord")
    known = [(r["site_ord"], r["province"], plain_name(r["province"])) for r in collect_small(named, MAX_SITES, "site table")]
    if not known:
        raise ValueError("the site table names no site")
    tables = {"predictions": predictions, "run_predictions": run_predictions}
    rows = [t.select(F.lit(source).alias("source"), "province", parse_prediction_hour(F.col("datetime")).alias("hour")) for source, t in tables.items()]
    hours = rows[0].unionByName(rows[1]).where(F.col("province").isNotNull()).groupBy("source", "province", "hour").agg(F.count("*").alias("n"))
    is_site = F.col("province").isin([site for _, site, _ in known])

    names = hours.where(~is_site).groupBy("source", "province").agg(F.sum("n").alias("n_rows"))
    names = names.withColumn("plain", _plain_names("province")).withColumn("near", _nearest_names(F.col("plain"), known))
    sure = (F.col("near.distance") <= max_edits) & (F.size("near.sites") == 1)
    names = names.select(
        "source", "province", F.col("near.distance").alias("distance"), F.when(sure, F.col("near.sites")[0]).alias("meant"), "n_rows"
    ).select("source", "province", "distance", "meant.*", "n_rows")

    present = hours.where(is_site).select("source", F.col("province").alias("site"), "hour")
    misnamed = hours.where(~is_site & F.col("hour").isNotNull()).select("source", "province", "hour")
    added = misnamed.join(names.where("site is not null").select("source", "province", "site"), ["source", "province"])
    added = added.join(present, ["source", "site", "hour"], "left_anti").groupBy("source", "province").agg(F.count("*").alias("n_hours_added"))
    return names.join(added, ["source", "province"], "left").select(
        "source", "province", "distance", "site_ord", "site", "n_rows", F.coalesce("n_hours_added", F.lit(0)).cast("bigint").alias("n_hours_added")
    )
