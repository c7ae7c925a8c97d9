"""Spelling variants of frequent words, found by an index of variable-length grams.

Words are cut into overlapping grams: two letters, or three where those are frequent. An edit changes
only the grams that touch it, and which those are is known for each word and each place. So for an
edit in a certain part of a word, a variant stands in the lists of all grams that the edit leaves as
they are. These lists are merged into one, by a hash of all those grams and their places, and each
variant found in it is verified.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import accumulate, chain

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyvane.llm.storage import stored

MIN_LENGTH = 7
MIN_COUNT = 2
DOMINANCE = 10
SHORTEST_GRAM = 2
LONGEST_GRAM = 3
# A gram of more than two letters is used if it makes up one part in so many of all grams of two letters.
SHARE = 20_000
# Parts of a word in which edits are looked for one by one.
PARTS = 7


def word_runs(text: str, min_length: int = 1) -> Column:
    """The runs of at least `min_length` Latin letters of a text column, with A-Z in lower case; null has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(f"[a-z\\u00C0-\\u00FF]{{{min_length},}}"), F.lit(0))


def frequent_grams(words: DataFrame) -> set[str]:
    """The frequent grams of 3 to `LONGEST_GRAM` letters, at most `SHARE` of each length.

    Whatever a frequent gram begins with is at least as frequent, so the grams form a tree.
    """
    starts = F.sequence(F.lit(1), F.length("word") - SHORTEST_GRAM + 1)
    gram = lambda size: F.transform(starts, lambda at: F.struct(F.lit(size).alias("size"), F.substring("word", at, F.lit(size)).alias("gram")))
    grams = words.select(F.explode(F.concat(*map(gram, range(SHORTEST_GRAM + 1, LONGEST_GRAM + 1)))).alias("g")).select("g.*")
    counts = grams.filter(F.length("gram") == F.col("size")).groupBy("gram").count()
    least = (words.agg(F.sum(F.length("word") - SHORTEST_GRAM + 1)).first()[0] or 0) / SHARE
    return {r["gram"] for r in counts.filter(F.col("count") > least).select("gram").collect()}


def cut_grams(word: str, frequent: set[str]) -> list[tuple[str, int]]:
    """For each place in a word but the last, the longest gram there, and where the letters that decide on it end.

    These are its own letters, and the next one if that could have made it longer.
    """
    grams = []
    for start in range(len(word) - SHORTEST_GRAM + 1):
        end = start + SHORTEST_GRAM
        while end - start < LONGEST_GRAM and end < len(word) and word[start : end + 1] in frequent:
            end += 1
        grams.append((word[start:end], end + (end - start < LONGEST_GRAM)))
    return grams


def merged_lists(word: str, frequent: set[str]) -> list[tuple[int, bool]]:
    """The lists that a word stands in, each with whether it is there as the longer word of a pair.

    A list is for words of one length with an edit in one part of them, and for words with one more
    letter in that part. It has the grams before and after the part that the edit leaves as they are.
    """
    grams, lists = cut_grams(word, frequent), []
    for more in (0, 1):
        length = len(word) - more
        for part in range(PARTS):
            start, end = part * length // PARTS, (part + 1) * length // PARTS + more
            before = [gram for gram, decided in grams if decided <= start]
            name = f"{length} {part} {' '.join(before)}|{' '.join(gram for gram, _ in grams[end:])}"
            lists.append((xxhash.xxh64_intdigest(name) - 2**63, bool(more)))
    return lists


def _lists(frequent: set[str]):
    @F.arrow_udf("array<struct<list: bigint, longer: boolean>>")
    def lists(words: pa.Array) -> pa.Array:
        found = [merged_lists(word, frequent) for word in words.to_pylist()]
        flat = list(chain.from_iterable(found))
        entries = pa.StructArray.from_arrays([pa.array([n for n, _ in flat], pa.int64()), pa.array([m for _, m in flat], pa.bool_())], ["list", "longer"])
        return pa.ListArray.from_arrays(pa.array([0, *accumulate(map(len, found))], pa.int32()), entries)

    return lists


def near_words(words: DataFrame) -> DataFrame:
    """(word, other) for all distinct `word`s that differ in one letter, in both directions."""
    posted = words.select("word", F.explode(_lists(frequent_grams(words))("word")).alias("at")).select("word", "at.*")
    a, b = posted.alias("a"), posted.alias("b")
    # Both sides are one shuffle, since neither is filtered alone.
    ordered = F.struct("a.longer", "a.word") < F.struct("b.longer", "b.word")
    once = F.col("a.longer").cast("int") + F.col("b.longer").cast("int") < 2
    pairs = a.join(b, (F.col("a.list") == F.col("b.list")) & ordered & once)
    near = pairs.filter(F.levenshtein("a.word", "b.word", 1) == 1).select(F.col("a.word").alias("word"), F.col("b.word").alias("other")).distinct()
    return near.select("word", "other").unionByName(near.select(F.col("other").alias("word"), F.col("word").alias("other")))


def spelling_variants(words: DataFrame, word_col: str = "word", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Groups misspelt words under their usual form. `words` has one row for each occurrence of a word.

    One row per distinct word of at least `min_length` letters and `min_count`
    occurrences: `word`; `form`, the most frequent word that differs from it in one letter (of
    equally frequent ones the first in order), if that is at least `DOMINANCE` times as frequent,
    else null; `root`, where forms of forms end, the word itself if it has none; `n` occurrences;
    `n_near` words that differ in one letter; `form_n` occurrences of the form. Null words do not
    count. Other columns are not read.
    """
    counted = words.select(F.col(word_col).alias("word")).filter(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    counted = stored(counted.filter(F.col("n") >= min_count))
    usual = F.min(F.struct((-F.col("other_n")).alias("rank"), "other"))
    near = near_words(counted.select("word")).join(counted.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    near = near.groupBy("word").agg(F.count("*").alias("n_near"), usual.alias("usual"))
    found = counted.join(near, "word", "left").withColumn("form_n", -F.col("usual.rank"))
    dominant = F.col("form_n") >= DOMINANCE * F.col("n")
    found = stored(
        found.select(
            "word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
            F.when(dominant, F.col("usual.other")).alias("form"), F.when(dominant, F.col("form_n")).alias("form_n"),
        )
    )
    # Each form is so much more frequent than the word before it that chains are short; every join doubles the steps taken.
    steps = math.log(max(counted.agg(F.max("n")).first()[0] or 1, DOMINANCE), DOMINANCE)
    further = lambda roots, _: roots.join(roots.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left").select(
        "word", F.coalesce("next", "root").alias("root")
    )
    roots = reduce(further, range(math.ceil(math.log2(steps + 1))), found.filter("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
