"""Conversations as training texts, with built-in Spark functions only.

A formatted conversation is a row of messages, `<|start|>ROLE<|text|>TEXT<|end|>` and a line break.
Adjacent turns of one role share a message, with `<|next|>` between their texts. Texts and roles
are escaped so that no control string occurs in them: each backslash is doubled and one is put
between `<` and `|`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>\n"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _split(text: Column, control: str) -> Column:
    return F.split(text, control.replace("|", r"\|"))


def formatted(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: the id column, `formatted`, and `loss_spans` (start, end).

    The spans hold the escaped text of each turn of `TRAINED_ROLE`, in code points with `end`
    exclusive. Turns are sorted by number, then role, then text, nulls first; repeated rows are
    turns of their own. Null texts and roles are empty. Rows with a null id form one conversation.
    A conversation is one row of the result, so it has to fit in one task.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"),
        escaped(F.coalesce(role_col, F.lit(""))).alias("role"),
        escaped(F.coalesce(text_col, F.lit(""))).alias("text"),
    )
    rows = turns.groupBy(F.col(id_col)).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    role = lambda i: F.get(F.col("turns"), i)["role"]
    starts = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: (i == 0) | (role(i) != role(i - 1)))
    rows = rows.withColumn("starts", starts)
    after = lambda k: F.coalesce(F.get(F.col("starts"), k + 1), F.size("turns"))
    message = lambda start, k: F.struct(
        role(start).alias("role"),
        F.transform(F.slice("turns", start + 1, after(k) - start), lambda t: t["text"]).alias("texts"),
    )
    rows = rows.withColumn("messages", F.transform("starts", message))
    written = lambda m: F.concat(F.lit(START), m["role"], F.lit(TEXT), F.array_join(m["texts"], NEXT), F.lit(END))

    sizes = F.flatten(
        F.transform(
            "messages",
            lambda m: F.transform(
                m["texts"],
                lambda text, i: F.struct(
                    F.when(i == 0, F.length(m["role"]) + len(START + TEXT)).otherwise(len(NEXT)).alias("before"),
                    F.length(text).alias("length"),
                    F.when(i == F.size(m["texts"]) - 1, len(END)).otherwise(0).alias("after"),
                    (m["role"] == TRAINED_ROLE).alias("trained"),
                ),
            ),
        )
    )
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def placed(so_far: Column, size: Column) -> Column:
        start = so_far["at"] + size["before"]
        end = start + size["length"]
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(
            (end + size["after"]).alias("at"),
            F.when(size["trained"], F.concat(so_far["spans"], span)).otherwise(so_far["spans"]).alias("spans"),
        )

    return rows.select(
        id_col,
        F.array_join(F.transform("messages", written), "").alias("formatted"),
        F.aggregate(sizes, nothing, placed, lambda s: s["spans"]).alias("loss_spans"),
    )


def turns_of(text: str) -> Column:
    """The turns (role, text) that a formatted conversation was made from, in order."""
    messages = F.filter(_split(F.col(text), START), lambda m: m != "")
    body = lambda m: F.regexp_replace(F.get(_split(m, TEXT), F.lit(1)), r"<\|end\|>\n$", "")
    turn = lambda m: F.transform(
        _split(body(m), NEXT), lambda t: F.struct(unescaped(F.get(_split(m, TEXT), F.lit(0))).alias("role"), unescaped(t).alias("text"))
    )
    return F.flatten(F.transform(messages, turn))


def trained_text(text: str, spans: str) -> Column:
    """All text under the loss mask of a formatted conversation, unescaped, with nothing between."""
    part = lambda s: unescaped(F.substring(F.col(text), s["start"] + 1, s["end"] - s["start"]))
    return F.array_join(F.transform(F.col(spans), part), "")
