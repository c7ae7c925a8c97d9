"""Near-duplicate documents by SimHash fingerprints and a hierarchical index in Gray order.

A fingerprint has 64 bits, each the majority over the hashes of a document's word shingles. Sorted
by Gray rank, neighbours differ in few bits, so a run of fingerprints shares many of them. The index
stores what a run shares once, in a node above it, and a search adds up the differences on its way
down: where they exceed the limit at a node, the whole run below it is left out.

The uppermost nodes are ranges of the sorted fingerprints, one for each group of tasks. Their shared
bits are a small table, which tells each fingerprint the few ranges that it has to be searched in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyvane.llm.components import star_links, with_component_ids
from skyvane.llm.storage import stored

SEED = 42
WIDTH = 3
MAX_DIFFERENCES = 2
# Fingerprints in a range, until there are so many ranges; then the ranges grow.
RANGE = 60_000
MAX_RANGES = 4096
_FANOUT = 8
_SEARCHED = 2000
_ROWS = 1 << 16


def fingerprint(text: bytes | None, width: int = WIDTH) -> int:
    """The bits that are set in more than half of the hashes of a text's shingles, repeated ones included.

    A text of fewer than `width` words is one shingle; one without words has no bit set.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    spaced, width = b" ".join(words), min(width, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - width + 1]
    parts = zip(starts.tolist(), ends[width - 1 :].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(spaced[s:e], SEED) for s, e in parts), "<u8", len(starts))
    times = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _ROWS):
        times += np.unpackbits(hashes[start : start + _ROWS].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * times > len(hashes)).view("<u8")[0])


def _fingerprints(width: int):
    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t, width) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return fingerprints


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each unsigned code in the order in which successive codes differ in one bit."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


class GrayIndex:
    """Levels of nodes over fingerprints in Gray order; `_FANOUT` nodes share one above them.

    A node holds the bits that all fingerprints below it agree in and that no node above it holds.
    """

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes[np.argsort(gray_rank(codes), kind="stable")]
        ones, zeros = [self.codes], [~self.codes]
        while len(ones[-1]) > 1:
            starts = np.arange(0, len(ones[-1]), _FANOUT)
            ones.append(np.bitwise_and.reduceat(ones[-1], starts))
            zeros.append(np.bitwise_and.reduceat(zeros[-1], starts))
        masks = [one | zero for one, zero in zip(ones, zeros, strict=True)]
        own = [mask & ~np.repeat(above, _FANOUT)[: len(mask)] for mask, above in zip(masks, masks[1:], strict=False)]
        self.levels = list(zip(ones, [*own, masks[-1]], strict=True))[::-1]

    def search(self, wanted: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (wanted, indexed) of fingerprints that differ in at most `most` bits."""
        query, node = np.arange(len(wanted)), np.zeros(len(wanted), np.int64)
        differences = np.zeros(len(wanted), np.int64)
        for depth, (ones, own) in enumerate(self.levels):
            if depth:
                children = (node[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
                there = children < len(ones)
                query, node, differences = np.repeat(query, _FANOUT)[there], children[there], np.repeat(differences, _FANOUT)[there]
            differences = differences + np.bitwise_count((wanted[query] ^ ones[node]) & own[node])
            near = differences <= most
            query, node, differences = query[near], node[near], differences[near]
        return wanted[query], self.codes[node]


def _links(most: int):
    """Reads ranges one after the other, each with its own fingerprints before those searched in it."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        index, current = None, None

        def searched(codes: np.ndarray) -> Iterator[pa.RecordBatch]:
            for start in range(0, len(codes), _SEARCHED):
                a, b = star_links(*index.search(codes[start : start + _SEARCHED], most))
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], ["a", "b"])

        def indexed() -> Iterator[pa.RecordBatch]:
            nonlocal index
            index = GrayIndex(np.concatenate(held))
            held.clear()
            yield from searched(index.codes)

        for batch in batches:
            places, guests = batch.column("range").to_numpy(), batch.column("guest").to_numpy(zero_copy_only=False)
            codes = batch.column("node").to_numpy().view(np.uint64)
            runs = np.flatnonzero((np.diff(places, prepend=-1) != 0) | (np.diff(guests, prepend=False)))
            for start, end in zip(runs, [*runs[1:], len(codes)], strict=True) if len(runs) else [(0, len(codes))]:
                if places[start] != current and held:
                    yield from indexed()
                current = places[start]
                if guests[start]:
                    if held:
                        yield from indexed()
                    yield from searched(codes[start:end])
                else:
                    held.append(codes[start:end])
        if held:
            yield from indexed()

    return links


def near_fingerprints(nodes: DataFrame, most: int = MAX_DIFFERENCES) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints `node` which chains of at most `most` differing bits connect."""

    @F.arrow_udf("bigint")
    def rank(codes: pa.Array) -> pa.Array:  # from the smallest signed number on
        return pa.array((gray_rank(codes.to_numpy().view(np.uint64)) ^ np.uint64(1 << 63)).view(np.int64))

    ranked = stored(nodes.select("node", rank("node").alias("rank")))
    ranges = min(MAX_RANGES, -(-ranked.count() // RANGE))
    shares = [k / ranges for k in range(1, ranges)]
    edges = ranked.agg(F.percentile_approx("rank", shares, 10 * MAX_RANGES)).first()[0] if shares else []
    edges = np.unique(np.array(edges or [], np.int64))

    @F.arrow_udf("bigint")
    def range_of(ranks: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(edges, ranks.to_numpy(), side="right"))

    members = ranked.select("node", range_of("rank").alias("range"))
    tops = members.groupBy("range").agg(F.bit_and("node").alias("ones"), F.bit_and(F.bitwise_not("node")).alias("zeros")).orderBy("range").collect()
    numbers = np.array([t["range"] for t in tops], np.int64)
    ones, zeros = (np.array([t[k] for t in tops], np.int64).view(np.uint64) for k in ("ones", "zeros"))

    @F.arrow_udf("array<bigint>")
    def later_ranges(codes: pa.Array, own: pa.Array) -> pa.Array:
        """The ranges after its own that may hold a near fingerprint; the others find it from theirs."""
        codes, own = codes.to_numpy().view(np.uint64), own.to_numpy()
        found = np.bitwise_count((codes[:, None] ^ ones) & (ones | zeros)) <= most
        found &= numbers > own[:, None]
        ends = np.concatenate([[0], np.cumsum(found.sum(axis=1))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(numbers[np.nonzero(found)[1]]))

    guests = members.select("node", F.explode(later_ranges("node", "range")).alias("range"), F.lit(True).alias("guest"))
    placed = members.select("node", "range", F.lit(False).alias("guest")).unionByName(guests)
    return placed.repartition("range").sortWithinPartitions("range", "guest").mapInArrow(_links(most), "a bigint, b bigint")


def fingerprint_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH, most: int = MAX_DIFFERENCES
) -> DataFrame:
    """One row per document: its id, `fingerprint` (a signed 64-bit number) and `component_id`.

    Documents are linked when their fingerprints differ in at most `most` bits. `component_id` is
    the smallest id that links lead to, the document's own included. Null texts and those without
    words have the fingerprint zero and are linked like others. Documents with one fingerprint are
    one node throughout, however many there are. A null id is never a component's id unless all its
    documents have null ids. Rows stay as often as they are repeated. Other columns are not read.
    """
    found = stored(docs.select(F.col(id_col).alias("id"), _fingerprints(width)(F.col(text_col)).alias("node")))
    labelled = with_component_ids(found, near_fingerprints(found.select("node").distinct(), most))
    return labelled.select(F.col("id").alias(id_col), F.col("node").alias("fingerprint"), "component_id")
