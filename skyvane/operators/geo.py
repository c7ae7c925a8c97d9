"""Nearest named site for every point, by great-circle distance.

The site table is a small fixed dimension (a few dozen named points).  It
is read once when the plan is built (bounded by ``MAX_SITES``) and shipped
inside the task closure, so matching is a narrow projection: no join, no
shuffle, no point-by-site pairs, and a hot point (such as the default
location) costs no more than any other row.

Each Arrow batch of points is scanned against all sites with vectorised
numpy: the argmin of the haversine term
``a = sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2)``, which grows with
distance.  ``argmin`` returns the first minimum over sites in ``site_ord``
order, so an exact tie goes to the lower ``site_ord``.  The distance to the
chosen site is then computed by the Spark expression ``haversine_km``.

Why not a pure Spark expression: Spark evaluates higher-order functions
(``transform`` over a site array) interpreted, at several microseconds per
comparison, and an expression unrolled over every site exceeds the 64 KB
generated-method limit once Catalyst fuses it into an aggregate.  A
cross join with the sites would materialise every point-site pair.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyvane.functions.geo import haversine_km, is_finite
from skyvane.operators.sizing import collect_small

# Upper bound on the site table, which travels with every task.
MAX_SITES = 20_000


NEAREST_TYPE = "struct<site_ord:int,province:string,lat:double,lon:double>"

# Cells of the (points x sites) distance block computed at once per batch.
_BLOCK_CELLS = 2_000_000


def _nearest_udf(ords: np.ndarray, names: list[str], lat_deg: np.ndarray, lon_deg: np.ndarray):
    """Vectorised nearest-site scan over Arrow batches (sites in site_ord order).

    Returns the chosen site (ord, name and point); the distance itself is
    computed afterwards by the Spark expression, so it never depends on how
    rows were batched.
    """
    rlat2 = np.radians(lat_deg)
    rlon2 = np.radians(lon_deg)
    cos2 = np.cos(rlat2)
    names_arr = np.asarray(names, dtype=object)

    @F.pandas_udf(NEAREST_TYPE)
    def nearest(lat: pd.Series, lon: pd.Series) -> pd.DataFrame:
        la = lat.to_numpy(dtype="float64", na_value=np.nan)
        lo = lon.to_numpy(dtype="float64", na_value=np.nan)
        n = len(la)
        site = np.full(n, -1, dtype="int64")
        ok = np.isfinite(la) & np.isfinite(lo)
        if len(ords):
            rows = np.flatnonzero(ok)
            step = max(1, _BLOCK_CELLS // len(ords))
            for lo_i in range(0, len(rows), step):
                idx = rows[lo_i : lo_i + step]
                r1 = np.radians(la[idx])[:, None]
                g1 = np.radians(lo[idx])[:, None]
                a = np.sin((rlat2 - r1) / 2) ** 2 + np.cos(r1) * cos2 * np.sin((rlon2 - g1) / 2) ** 2
                np.clip(a, 0.0, 1.0, out=a)
                site[idx] = np.argmin(a, axis=1)  # first minimum: the lower site_ord wins a tie
        found = site >= 0
        pick = np.maximum(site, 0)
        out = pd.DataFrame(
            {
                "site_ord": pd.array(ords[pick] if len(ords) else np.zeros(n, "int64"), dtype="Int32"),
                "province": names_arr[pick] if len(ords) else np.full(n, None, dtype=object),
                "lat": lat_deg[pick] if len(ords) else np.full(n, np.nan),
                "lon": lon_deg[pick] if len(ords) else np.full(n, np.nan),
            }
        )
        out.loc[~found, "site_ord"] = pd.NA
        out.loc[~found, "province"] = None
        out.loc[~found, ["lat", "lon"]] = np.nan
        return out

    return nearest


def with_nearest_site(
    df: DataFrame,
    sites: DataFrame,
    lat: str = "latitude",
    lon: str = "longitude",
) -> DataFrame:
    """Add ``site_ord``, ``province`` and ``distance_km`` of the nearest site.

    Rows with a non-finite coordinate get nulls.  There is no distance limit:
    any finite point gets a site.  Sites without a finite point are never
    chosen; more than ``MAX_SITES`` sites raise an error.

    The site table is a small, size-checked dimension read once when the
    plan is built.  Each Arrow batch of points is scanned against all sites
    with vectorised numpy (argmin of the haversine term), which is two orders
    of magnitude cheaper per comparison than Spark's interpreted
    higher-order functions, and keeps the generated code small.
    """
    located = sites.where(is_finite(F.col("lat")) & is_finite(F.col("lon")))
    rows = collect_small(
        located.select("site_ord", "province", "lat", "lon").orderBy("site_ord"), MAX_SITES, "site table"
    )
    ords = np.array([r["site_ord"] for r in rows], dtype="int64")
    names = [r["province"] for r in rows]
    udf = _nearest_udf(
        ords, names, np.array([r["lat"] for r in rows], dtype="float64"), np.array([r["lon"] for r in rows], dtype="float64")
    )
    out = df.withColumn("_near", udf(F.col(lat).cast("double"), F.col(lon).cast("double")))
    found = F.col("_near.site_ord").isNotNull()
    distance = haversine_km(F.col(lat), F.col(lon), F.col("_near.lat"), F.col("_near.lon"))
    return out.select(
        *df.columns,
        F.col("_near.site_ord").alias("site_ord"),
        F.col("_near.province").alias("province"),
        F.when(found, distance).alias("distance_km"),
    )


def site_distance_pairs(sites: DataFrame) -> DataFrame:
    """Distance between every ordered pair of sites, including each with itself.

    The site table is a bounded dimension, so the pairs are produced by
    exploding the site array on each site row rather than by a join.
    """
    collect_small(sites.select("site_ord"), MAX_SITES, "site table")
    arr = sites.select(F.collect_list(F.struct("site_ord", "lat", "lon"))).scalar()
    return sites.select(
        F.col("site_ord").alias("site_a"), "lat", "lon", F.explode(arr).alias("b")
    ).select(
        "site_a",
        F.col("b.site_ord").alias("site_b"),
        haversine_km(F.col("lat"), F.col("lon"), F.col("b.lat"), F.col("b.lon")).alias("distance_km"),
    )
