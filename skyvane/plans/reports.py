"""Model accuracy reports: parsing and flattening documents of varying shape.

Reports are parsed into Spark's semi-structured ``VARIANT`` type, so a
report of unexpected shape, a truncated file or an empty one becomes a row
saying so instead of a failed job.  Expected layout::

    {"run": ..., "metrics": {variable: {model: {"mae", "rmse", "r2"}}}, ...}
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _without_bom(text: Column) -> Column:
    return F.regexp_replace(text, "^﻿", "")


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def parsed_reports(reports: DataFrame) -> DataFrame:
    """Adds ``text`` (mark removed), ``doc`` (variant or null) and ``parsed``."""
    text = _without_bom(F.col("report"))
    # The parser stops after the first value; as the only element of an array, nothing can follow it.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("text"), F.lit("]")))
    alone = F.rtrim(F.col("text"), F.lit(" \t\r\n")).endswith("}") & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return (
        reports.withColumn("text", text)
        .withColumn("doc", F.when(listed.isNotNull() & alone, F.try_parse_json(F.col("text"))))
        .withColumn("parsed", _is_object(F.col("doc")))
    )


def _metric_entries(doc: Column) -> Column:
    """Array of (variable, model, value) for every entry under ``metrics``."""
    by_variable = F.try_variant_get(doc, "$.metrics", "map<string,variant>")
    per_variable = F.transform(
        F.map_entries(F.coalesce(by_variable, F.create_map().cast("map<string,variant>"))),
        lambda e: F.transform(
            F.map_entries(
                F.coalesce(
                    F.try_variant_get(e["value"], "$", "map<string,variant>"),
                    F.create_map().cast("map<string,variant>"),
                )
            ),
            lambda m: F.struct(
                e["key"].alias("variable"), m["key"].alias("model"), m["value"].alias("value")
            ),
        ),
    )
    return F.flatten(per_variable)


def load_model_reports(reports: DataFrame) -> DataFrame:
    """One row per report: parses?, run, count of metric objects, the text itself."""
    p = parsed_reports(reports)
    objects = F.filter(_metric_entries(F.col("doc")), lambda x: _is_object(x["value"]))
    return p.select(
        "path",
        "parsed",
        F.when(F.col("parsed"), F.try_variant_get(F.col("doc"), "$.run", "string")).alias("run"),
        F.when(F.col("parsed"), F.size(objects)).otherwise(F.lit(0)).cast("int").alias("n_metrics"),
        F.when(F.col("parsed"), F.col("text")).alias("report_json"),
    )


def _number(v: Column, field: str) -> Column:
    x = F.try_variant_get(v, f"$.{field}", "variant")
    return F.when(F.schema_of_variant(x).rlike(_NUMERIC), F.try_variant_get(x, "$", "double"))


def model_report_metrics(reports: DataFrame) -> DataFrame:
    """One row per report and (variable, model) metric object: mae, rmse, r2."""
    p = parsed_reports(reports).where(F.col("parsed"))
    entries = p.select(
        "path",
        F.try_variant_get(F.col("doc"), "$.run", "string").alias("run"),
        F.explode(_metric_entries(F.col("doc"))).alias("e"),
    ).where(_is_object(F.col("e.value")))
    return entries.select(
        "path",
        "run",
        F.col("e.variable").alias("variable"),
        F.col("e.model").alias("model"),
        _number(F.col("e.value"), "mae").alias("mae"),
        _number(F.col("e.value"), "rmse").alias("rmse"),
        _number(F.col("e.value"), "r2").alias("r2"),
    )
