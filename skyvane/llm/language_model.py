"""How usual a document's word order is in its corpus: a stupid-backoff bigram model, as joins.

The counts of all words and word pairs form a table that is partitioned by hash range. Documents
are taken in blocks, so that a block sends each of its n-grams once, however often it holds them.
In its hash range an n-gram meets those of the other blocks; their sum goes back to every block,
where the logarithms of the scores are summed per document.

An n-gram is a 64-bit hash. Rows hold all n-grams that a block sends to a hash range, in order, so
the sums that come back need not name them again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyvane.llm.words import run_hashes, word_hashes

BACKOFF = 0.4
MIN_PAIR_COUNT = 2
BLOCK_BYTES = 8_000_000
# What precedes the first word of a text, and what stands for any word; neither can be a word.
_BEGINNING, _ANY = b"", b" "


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers with their bytes by significance, so that small ones compress well."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _text_hashes(texts: pa.ChunkedArray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text the hashes of its words, after one for the beginning, and of its word pairs."""
    found = []
    for text in texts.cast(pa.binary()).to_pylist():
        words = word_hashes([_BEGINNING, *(text or b"").lower().split()])
        found.append((words, run_hashes(words, 2)))
    return found


def _counted(hashes: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of texts in order, and how often each occurs; texts without words have none."""
    pairs = sum(len(p) for _, p in hashes)
    if not pairs:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    parts = [part for words, pairs_of_text in hashes if len(pairs_of_text) for part in (words, pairs_of_text)]
    ngrams, times = np.unique(np.concatenate([*parts, word_hashes([_ANY])]), return_counts=True)
    times[np.searchsorted(ngrams, word_hashes([_ANY]))] = pairs
    return ngrams, times


def _sent(ranges: int):
    """Cuts the n-grams of a block of documents by hash range."""
    edges = np.array([2**64 * k // ranges for k in range(1, ranges)], np.uint64)

    def sent(block: pa.Table) -> pa.Table:
        ngrams, times = _counted(_text_hashes(block["text"]))
        cuts = np.searchsorted(ngrams, edges)
        rows = [
            (k, _packed(np.diff(part, prepend=np.uint64(0))), _packed(n))
            for k, (part, n) in enumerate(zip(np.split(ngrams, cuts), np.split(times, cuts), strict=True))
            if len(part)
        ]
        number = block["block"][0].as_py()
        return pa.table(
            {
                "range": pa.array([k for k, _, _ in rows], pa.int64()),
                "block": pa.array([number] * len(rows), pa.int64()),
                "ngrams": pa.array([g for _, g, _ in rows], pa.binary()),
                "times": pa.array([n for _, _, n in rows], pa.binary()),
            }
        )

    return sent


def _summed(part: pa.Table) -> pa.Table:
    """Replaces the occurrences in each block by those in all blocks, for one hash range."""
    ngrams = [np.cumsum(_unpacked(g), dtype=np.uint64) for g in part["ngrams"].to_pylist()]
    times = np.concatenate([_unpacked(n) for n in part["times"].to_pylist()]).astype(np.int64)
    _, place = np.unique(np.concatenate(ngrams), return_inverse=True)
    order = np.argsort(place, kind="stable")
    starts = np.flatnonzero(np.diff(place[order], prepend=-1))
    sums = np.add.reduceat(times[order], starts)[place]
    counts = [_packed(c) for c in np.split(sums, np.cumsum([len(g) for g in ngrams])[:-1])]
    return pa.table({"range": part["range"], "block": part["block"], "counts": pa.array(counts, pa.binary())})


def _scored(block: pa.Table, counts: pa.Table) -> pa.Table:
    """`n_words` and `mean_log_score` of a block's documents, from the corpus counts of its n-grams."""
    hashes = _text_hashes(block["text"])
    ngrams, _ = _counted(hashes)
    parts = [_unpacked(c) for c in counts.sort_by("range")["counts"].to_pylist()]
    count = np.concatenate([np.empty(0), *parts])
    of = lambda wanted: count[np.searchsorted(ngrams, wanted)]
    means: list[float | None] = []
    for words, pairs in hashes:
        if len(pairs):
            single, double = of(words), of(pairs)
            alone = BACKOFF * single[1:] / of(word_hashes([_ANY]))
            means.append(float(np.log(np.where(double >= MIN_PAIR_COUNT, double / single[:-1], alone)).mean()))
        else:
            means.append(None)
    return pa.table(
        {"id": block["id"], "n_words": pa.array([len(p) for _, p in hashes], pa.int64()), "mean_log_score": pa.array(means, pa.float64())}
    )


def corpus_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, `n_words` and `mean_log_score`.

    A word after another scores count(pair) / count(before) if the corpus holds the pair at least
    `MIN_PAIR_COUNT` times, and else `BACKOFF` times its share of all words. All documents are
    counted. The mean is null for a null text and for one without words. Repeated rows count each
    time and get equal scores. Other columns are not read.

    Blocks hold some `BLOCK_BYTES` of text, and there are as many hash ranges as blocks, so both
    grow in number with the corpus and not in size.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = max(least, -(-size // BLOCK_BYTES))
    blocks = docs.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(n))).repartition(n, "block")
    sent = blocks.groupBy("block").applyInArrow(_sent(n), "range bigint, block bigint, ngrams binary, times binary")
    counts = sent.groupBy("range").applyInArrow(_summed, "range bigint, block bigint, counts binary")
    id_type = docs.schema["id"].dataType.simpleString()
    scores = blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(
        _scored, f"id {id_type}, n_words bigint, mean_log_score double"
    )
    return scores.withColumnRenamed("id", id_col)
