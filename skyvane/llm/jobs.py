"""One function `job(spark, base_dir) -> DataFrame` for each corpus report.

Each applies an operator of this package to a whole Parquet table in `base_dir` and returns its
result in columns that two runs can be compared by: counts, and digests of spans, items and texts.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyvane.llm.chat import formatted, trained_text, turns_of
from skyvane.llm.decontamination import contamination
from skyvane.llm.fingerprints import fingerprint_groups
from skyvane.llm.language_model import corpus_scores
from skyvane.llm.line_rules import base_failed, cleaned_lines, keeps_enough
from skyvane.llm.main_text import main_text
from skyvane.llm.near_duplicates import near_duplicates
from skyvane.llm.packing import pack
from skyvane.llm.personal_data import BASE_KINDS, personal_spans
from skyvane.llm.phrases import collocations
from skyvane.llm.quality import THRESHOLD, fit_quality


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The ranks of the byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def added_tokens() -> dict[str, int]:
    """The strings that the same vocabulary turns into one token each before merging, and their ids."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def _held_out(doc_id: str) -> Column:
    """Whether a document belongs to the fifth of all ids whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def main_text_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per web page: the text of its article."""
    pages = _table(spark, base_dir, "pages").select("page_id", "url", main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def personal_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how many emails, IP addresses, cards and phone numbers it holds, and where."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = _table(spark, base_dir, "documents").select("doc_id", personal_spans("text").alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans")
    )


def contamination_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how many of its words stand in passages of benchmark items, and in which items."""
    found = contamination(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how usual its word order is among all documents."""
    return corpus_scores(_table(spark, base_dir, "documents"))


def line_rules_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: figures about its words and lines, and whether it is kept after line cleaning."""
    rows = _table(spark, base_dir, "documents").select("doc_id", cleaned_lines("text").alias("found"))
    figures = [f"found.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return rows.select(
        "doc_id", *figures, base_failed("found").alias("base_failed"), (~base_failed("found") & keeps_enough("found")).alias("kept")
    )


def chat_report(turns: DataFrame) -> DataFrame:
    """Per conversation: its turns and its text under the loss mask, read back from the formatted text."""
    rows = formatted(turns).withColumns({"turns": turns_of("formatted"), "trained": trained_text("formatted", "loss_spans")})
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return rows.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def near_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the group of near copies, by pairs of words, that it belongs to."""
    return near_duplicates(_table(spark, base_dir, "documents"), width=2)


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: a quality score learned from the labels of four fifths of the ids."""
    docs = _table(spark, base_dir, "documents")
    ranker = fit_quality(docs, _table(spark, base_dir, "labels").filter(~_held_out("doc_id")))
    scored = docs.select("doc_id", _held_out("doc_id").alias("held_out"), ranker.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def packing_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per piece of a document: the sequence of 2,048 tokens that it is packed into, and its place there."""
    pieces = pack(_table(spark, base_dir, "documents"), tokenizer_file(), added_tokens=added_tokens())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def phrase_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per language: the 2,000 phrases whose words belong together most."""
    return collocations(_table(spark, base_dir, "documents"), most=2000)


def fingerprint_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint, and the group of near fingerprints that it belongs to."""
    found = fingerprint_groups(_table(spark, base_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
