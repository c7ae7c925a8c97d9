"""Removal of benchmark passages from training documents, with built-in Spark functions only.

Benchmark texts are cut into windows of 13 normalised words. The hashes of the windows' first words
form a set of fixed size that every task holds, and each position of every document is looked up in
it. Where it hits, the whole window is compared with the windows of the benchmark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 13
_ANCHOR = 4
# Size of the table of window beginnings that every task holds: 256 kB.
_BITS = 2**21
_BLOCK = 1000
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The same for texts that still have capitals.
_RAW_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_RAW_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def normalised_words(text: str) -> Column:
    """Words of a text column: runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, _BETWEEN), "")


def _anchor(words: Column, start: Column, width: Column) -> Column:
    return F.pmod(F.xxhash64(F.slice(words, start, F.least(F.lit(_ANCHOR), width))), F.lit(_BITS))


def anchor_bits(windows: DataFrame) -> DataFrame:
    """One row with `anchor_bits`: an array of `_BITS` bits in which those of the windows' anchors are set."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("anchor").bitwiseAND(63).cast("int"))
    parts = windows.groupBy(F.shiftright("anchor", 6).alias("id")).agg(F.bit_or(bit).alias("bits"))
    every = windows.sparkSession.range(_BITS // 64).join(parts, "id", "left")
    in_order = F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0).cast("bigint")).alias("bits"))))
    return every.agg(F.transform(in_order, lambda part: part["bits"]).alias("anchor_bits"))


def _possible(words: Column, length: int) -> Column:
    """Where in the first `_BLOCK` words of a block a window may begin, judged by its first `length` words."""
    starts = F.sequence(F.lit(1), F.least(F.size(words), F.lit(_BLOCK)))
    anchors = F.transform(starts, lambda i: _anchor(words, i, F.lit(length)))
    found = lambda a: F.getbit(F.get("anchor_bits", F.shiftright(a, 6).cast("int")), a.bitwiseAND(63).cast("int")) == 1
    return F.array_compact(F.transform(anchors, lambda a, i: F.when(found(a), i)))


def _runs(words: Column, width: int, first: Column, possible: Column) -> Column:
    """(position, width, run) of the runs of `width` words that start at the possible places of a block."""
    run = lambda i: F.struct(
        (first + i).alias("position"), F.lit(width).alias("width"), F.array_join(F.slice(words, i + 1, width), " ").alias("run")
    )
    return F.transform(F.filter(possible, lambda i: i + width <= F.size(words)), run)


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(run, width, anchor, items): each distinct window, the hash of its first words, and the items it occurs in.

    Items are sorted strings.
    An item of fewer words than a window is one window; an item without words has none.
    """
    words = benchmark.select(F.col(id_col).cast("string").alias("item"), normalised_words(text_col).alias("words"))
    n = F.size("words")
    width = F.least(n, F.lit(WINDOW))
    starts = F.when(n > 0, F.sequence(F.lit(1), n - width + 1))
    windows = words.withColumn("width", width).select("item", "words", "width", F.explode(starts).alias("start"))
    anchor = _anchor(F.col("words"), F.col("start"), F.col("width"))
    run = F.array_join(F.slice("words", F.col("start"), F.col("width")), " ")
    return windows.groupBy(run.alias("run"), "width", anchor.alias("anchor")).agg(F.sort_array(F.collect_set("item")).alias("items"))


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """How much of each document is benchmark text: one row per row of `docs`.

    Returns the id column, `text_hash`, `n_words`, `spans` (position and width in words of every
    window found, in order), `n_hit` (words inside any of them), `items` (ids found, as sorted
    strings) and `contaminated`: at least one word in 20 is hit. Null texts and texts without words
    have no words and are clean; an empty benchmark leaves all documents clean. Repeated rows give
    equal rows.

    Words of an item without an id count as hit, but no item is listed for them. Long documents are
    read in blocks, so no row grows with their length. The larger a benchmark, the more runs that only
    begin like one of its windows are joined with them.
    """
    windows = benchmark_windows(benchmark, item_col, item_text_col)
    widths = sorted(row["width"] for row in windows.select("width").distinct().collect()) or [WINDOW]

    row = [F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_hash")]
    words = docs.select(*row, normalised_words(text_col).alias("words"))
    starts = F.when(F.size("words") > 0, F.sequence(F.lit(0), F.size("words") - 1, F.lit(_BLOCK)))
    block = lambda at: F.struct(at.alias("first"), F.slice("words", at + 1, _BLOCK + WINDOW - 1).alias("words"))
    blocks = words.select("id", "text_hash", F.explode(F.transform(starts, block)).alias("block"))
    # A join with a single row, on a constant.
    blocks = blocks.withColumn("one", F.lit(1)).join(F.broadcast(anchor_bits(windows).withColumn("one", F.lit(1))), "one")
    words, first = F.col("block.words"), F.col("block.first")
    places = {length: f"possible {length}" for length in {min(width, _ANCHOR) for width in widths}}
    blocks = blocks.select("id", "text_hash", "block", *[_possible(words, length).alias(name) for length, name in places.items()])
    runs = [_runs(words, width, first, F.col(places[min(width, _ANCHOR)])) for width in widths]
    found = (
        blocks.select("id", "text_hash", F.explode(F.concat(*runs)).alias("at"))
        .select("id", "text_hash", "at.*")
        .join(windows.drop("anchor"), ["run", "width"])
    )
    hits = found.groupBy(F.col("id").alias("hit_id"), F.col("text_hash").alias("hit_hash")).agg(
        F.sort_array(F.collect_set(F.struct("position", "width"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    counted = docs.select(*row, F.size(normalised_words(text_col)).cast("bigint").alias("n_words"))
    joined = counted.join(hits, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash")), "left")
    state = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

    def covered(so_far: Column, span: Column) -> Column:
        end = F.greatest(so_far["end"], span["position"] + span["width"])
        return F.struct(end.alias("end"), (so_far["n"] + end - F.greatest(so_far["end"], span["position"])).alias("n"))

    n_hit = F.coalesce(F.aggregate("spans", state, covered, lambda s: s["n"]), F.lit(0)).cast("bigint")
    return joined.select(
        F.col("id").alias(id_col),
        "text_hash",
        "n_words",
        F.coalesce("spans", F.array().cast("array<struct<position:int,width:int>>")).alias("spans"),
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def without_spans(text: str, spans: str) -> Column:
    """A text column without the words that lie in `spans`, each removed with what follows it.

    What stands before the first word stays. The text must be the one that the spans were found in.
    """
    parts = F.regexp_extract_all(F.col(text), F.lit(f"{_RAW_WORD}(?:{_RAW_BETWEEN})?"), F.lit(0))
    keep = lambda part, i: ~F.exists(F.col(spans), lambda s: (i >= s["position"]) & (i < s["position"] + s["width"]))
    before = F.regexp_extract(F.col(text), f"^{_RAW_BETWEEN}", 0)
    kept = F.transform(
        F.filter(F.transform(parts, lambda part, i: F.struct(part.alias("part"), keep(part, i).alias("keep"))), lambda p: p["keep"]),
        lambda p: p["part"],
    )
    return F.when(F.size(spans) > 0, F.concat(before, F.array_join(kept, ""))).otherwise(F.col(text))


def decontaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", remove: str = "documents") -> DataFrame:
    """The rows and columns of `docs` without benchmark text.

    `remove="documents"` drops contaminated documents and leaves the others as they are;
    `remove="spans"` keeps every document and cuts the passages found out of its text.
    """
    found = contamination(docs, benchmark, id_col, text_col).filter("contaminated" if remove == "documents" else "n_hit > 0")
    found = found.select(F.struct(F.col(id_col).alias("id"), F.col("text_hash").alias("hash")).alias("hit"), "spans").distinct()
    # The documents' own columns are kept together in one, so their names can't clash with others.
    rows = docs.select(F.struct("*").alias("row"), F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash")).alias("key"))
    same = F.col("key.id").eqNullSafe(F.col("hit.id")) & (F.col("key.hash") == F.col("hit.hash"))
    if remove == "documents":
        return rows.join(found, same, "left_anti").select("row.*")
    rows = rows.join(found, same, "left").withColumn("text", F.col("row").getField(text_col))
    cut = F.when(F.col("spans").isNull(), F.col("text")).otherwise(without_spans("text", "spans"))
    return rows.select(*[cut.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns])
