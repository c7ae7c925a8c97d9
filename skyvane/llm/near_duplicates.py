"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

Every document is a set of word shingles with a signature of `COORDINATES` minima. Two documents
of similarity s agree in each coordinate with probability s, so a pair at the threshold of 0.8
agrees in fewer than `MATCHES` of 64 coordinates about twice in 100 million pairs.

Documents are posted under their (coordinate, value) pairs. A pair of documents with `MATCHES`
common postings must share one of its rarest 64 - `MATCHES` + 1, so the long lists of very
frequent shingles are never merged. Within a list, matching coordinates are counted, and pairs with
`MATCHES` of them are candidates. The full shingle sets of documents that candidates connect meet
once, where every link is confirmed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyvane.llm.components import connected_components, merged, with_component_ids
from skyvane.llm.prefilter import with_partner_flag
from skyvane.llm.storage import discard, stored
from skyvane.llm.words import shingle_set, texts_of

COORDINATES = 64
MATCHES = 32
LIST_BLOCK = 4000
SET_BLOCK = 1_000_000
_COLUMNS = 2048
_MULTIPLIERS = np.random.default_rng(20).integers(0, 2**64, (COORDINATES, 1), np.uint64, endpoint=False) | np.uint64(1)
_SKETCH = "struct<n_shingles: bigint, node: bigint, postings: array<bigint>, signature: binary>"


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of the `COORDINATES` hash functions over a set that is not empty."""
    smallest = np.full(COORDINATES, 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), _COLUMNS):
        part = shingles[start : start + _COLUMNS]
        np.minimum(smallest, ((part ^ (part >> np.uint64(31))) * _MULTIPLIERS).min(axis=1), out=smallest)
    return smallest


def _sketch(width: int):
    """Size and hash of a text's shingle set, its postings, and one byte of each for counting matches."""
    coordinate = np.arange(COORDINATES, dtype=np.uint64)

    @F.arrow_udf(_SKETCH)
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, nodes, postings = [], [], []
        for text in texts_of(texts):
            shingles = shingle_set(text, width)
            sizes.append(len(shingles))
            nodes.append(xxhash.xxh3_64_intdigest(shingles.tobytes()))
            if len(shingles):
                postings.append(signature(shingles) // np.uint64(COORDINATES) * np.uint64(COORDINATES) + coordinate)
        ends = np.cumsum([0] + [COORDINATES * (n > 0) for n in sizes], dtype=np.int32)
        values = np.concatenate(postings) if postings else np.empty(0, np.uint64)
        matched = (values >> np.uint64(24)).astype(np.uint8).tobytes()
        return pa.StructArray.from_arrays(
            [
                pa.array(sizes, pa.int64()),
                pa.array(np.array(nodes, np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64))),
                pa.array([matched[s:e] for s, e in zip(ends, ends[1:], strict=False)], pa.binary()),
            ],
            ["n_shingles", "node", "postings", "signature"],
        )

    return sketch


def _shingles(width: int):
    @F.arrow_udf("binary")
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(t, width).tobytes() for t in texts_of(texts)], pa.binary())

    return shingles


def rarest_postings(sketches: DataFrame) -> DataFrame:
    """The (posting, node, members) rows under which documents have to meet.

    A document keeps the rarest of its postings, so many that any two documents with `MATCHES`
    common postings keep one in common. Postings of a single document count as its rarest and are
    then dropped, so most documents without a near copy keep none.
    """
    postings = sketches.select("node", F.explode("postings").alias("posting"))
    counts = stored(postings.groupBy("posting").count().filter("count > 1"))
    shared = postings.join(counts, "posting").groupBy("node").agg(F.sort_array(F.collect_set(F.struct("count", "posting"))).alias("own"))
    rarest = F.slice("own", 1, F.size("own") - MATCHES + 1)
    kept = stored(shared.filter(F.size("own") >= MATCHES).select("node", F.explode(F.transform(rarest, lambda p: p["posting"])).alias("posting")))
    discard(counts)
    members = kept.groupBy("posting").agg(F.count("*").alias("members")).filter("members > 1")
    return kept.join(members, "posting")


def _in_blocks(rows: DataFrame, group: str, blocks: Column) -> DataFrame:
    """Deals the nodes of each group over blocks, and copies them to a `place` for every pair of blocks.

    Rows of one place are then adjacent; each pair of nodes of a group has a common place.
    """
    block = F.pmod(F.xxhash64("node"), blocks)
    paired = rows.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
    place = F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other"))
    return paired.withColumn("place", place).repartition("place").sortWithinPartitions("place")


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of each run of rows with one `place`, the first column, from rows sorted by it."""
    held = None
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        columns = columns if held is None else [np.concatenate(pair) for pair in zip(held, columns, strict=True)]
        starts = np.flatnonzero(np.diff(columns[0], prepend=columns[0][:1] + 1)) if len(columns[0]) else [0]
        for start, end in zip(starts, starts[1:], strict=False):
            yield [c[start:end] for c in columns]
        held = [c[starts[-1] :] for c in columns]
    if held is not None:
        yield held


def _linking(alike: Callable[..., Callable[[int, np.ndarray], np.ndarray]]):
    """Writes as few links (a, b) as connect the nodes of each place that `alike` calls alike."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = lambda a, b: pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in (a, b)], ["a", "b"])
        a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for _, nodes, *columns in _places(batches):
            if len(nodes) > 1:
                label = merged(len(nodes), alike(*columns))
                moved = label != np.arange(len(nodes))
                a.append(nodes[moved])
                b.append(nodes[label[moved]])
                if len(a) >= 10_000:
                    yield written(a, b)
                    a, b = a[:1], b[:1]
        yield written(a, b)

    return links


def _matching(signatures: np.ndarray) -> Callable[[int, np.ndarray], np.ndarray]:
    """Which others agree with a member in `MATCHES` coordinates."""
    table = np.frombuffer(b"".join(signatures), np.uint8).reshape(-1, COORDINATES)
    return lambda i, others: (table[others] == table[i]).sum(axis=1) >= MATCHES


def _similar(percent: int):
    """Which others agree with a member in `MATCHES` coordinates and in enough of their full sets."""

    def alike(signatures: np.ndarray, sets: np.ndarray) -> Callable[[int, np.ndarray], np.ndarray]:
        matching, sets = _matching(signatures), [np.frombuffer(s, np.uint64) for s in sets]
        sizes = np.array([len(s) for s in sets])

        def linked(i: int, others: np.ndarray) -> np.ndarray:
            found = matching(i, others)
            chosen = np.flatnonzero(found)
            for part in np.split(chosen, range(100, len(chosen), 100)) if len(chosen) else []:
                near = others[part]
                values = np.concatenate([sets[j] for j in near])
                place = np.minimum(np.searchsorted(sets[i], values), sizes[i] - 1)
                common = np.add.reduceat(sets[i][place] == values, np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
                found[part] = (100 + percent) * common >= percent * (sizes[i] + sizes[near])
            return found

        return linked

    return alike


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: its id, `n_shingles`, `component_id` and `kept`.

    Documents are linked when the intersection of their sets of `width`-word shingles holds at
    least `percent` hundredths of the union; every link is confirmed on the full sets.
    `component_id` is the smallest id that links lead to, the document's own included, and `kept`
    is true for that document alone. A null text or one without words has no shingles and is
    linked with nothing. Documents with equal sets are one node throughout, however many there
    are. Rows with the same id and text give equal rows; a null id is never a component's id
    unless all its documents have null ids. Other columns are not read.

    A posting list of more than `LIST_BLOCK` different sets, or a group of candidates with more than
    `SET_BLOCK` shingles, is compared in pairs of blocks by as many tasks. Within a block, documents
    that links already connect are not compared again.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = stored(docs.select("id", F.xxhash64("text").alias("text_hash"), _sketch(width)("text").alias("s")).select("id", "text_hash", "s.*"))
    full = sketches.filter("n_shingles > 0")
    first = F.min(F.struct(F.col("id").isNull().alias("unknown"), "id", "text_hash", "n_shingles", "signature"))
    nodes = full.groupBy("node").agg(first.alias("first")).select("node", "first.*")

    meetings = rarest_postings(full)
    lists = _in_blocks(meetings.join(nodes.select("node", "signature"), "node"), "posting", F.ceil(F.col("members") / LIST_BLOCK))
    candidates = connected_components(lists.select("place", "node", "signature").mapInArrow(_linking(_matching), "a bigint, b bigint"))

    sizes = candidates.join(nodes, "node")
    blocks = sizes.groupBy("component").agg(F.ceil(F.sum("n_shingles") / SET_BLOCK).alias("blocks"))
    chosen = stored(sizes.join(blocks, "component").select("component", "blocks", "node", "signature", "id", "text_hash"))
    key = F.xxhash64("id", "text_hash")
    texts = with_partner_flag(docs.withColumn("text_hash", F.xxhash64("text")), key, chosen, key, "possible").filter("possible")
    same = texts["id"].eqNullSafe(chosen["id"]) & (texts["text_hash"] == chosen["text_hash"])
    sets = texts.join(chosen, same).select("component", "blocks", "node", "signature", "text").dropDuplicates(["node"])
    sets = sets.withColumn("shingles", _shingles(width)("text"))
    places = _in_blocks(sets, "component", F.col("blocks")).select("place", "node", "signature", "shingles")
    links = places.mapInArrow(_linking(_similar(percent)), "a bigint, b bigint")
    found = with_component_ids(full.select("id", "n_shingles", "node"), links).select("id", "n_shingles", "component_id")
    alone = sketches.filter("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return found.unionByName(alone).select(
        F.col("id").alias(id_col), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def deduplicated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """The rows and columns of `docs` with one document of each group of near copies.

    The document of the smallest id stays. Documents without words all stay. Of repeated rows with
    the same id and text one stays; rows of one id with different texts stay if any of them does.
    Only rows that may have to go are shuffled.
    """
    found = near_duplicates(docs, id_col, text_col, width, percent).groupBy(F.col(id_col).alias("id"))
    doubtful = stored(found.agg(F.count("*").alias("rows"), F.max("kept").alias("kept")).filter("rows > 1 or not kept"))
    own = F.col("row").getField(id_col)
    rows = with_partner_flag(docs.select(F.struct("*").alias("row")), F.xxhash64(own), doubtful, F.xxhash64("id"), "possible")
    gone = doubtful.filter("not kept").select("id")
    checked = rows.filter("possible").join(gone, own.eqNullSafe(gone["id"]), "left_anti").select("row.*").dropDuplicates([id_col, text_col])
    return rows.filter("not possible").select("row.*").unionByName(checked)
