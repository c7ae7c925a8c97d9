"""A quality score learned from preferences between pairs of documents (Bradley-Terry).

A document's score is linear in a few figures about its text. Of a good and a bad document the good
one is preferred, with a probability that is logistic in the difference of their scores. The
weights are learned from such pairs; the threshold is a quantile of the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from skyvane.llm.prefilter import with_partner_flag
from skyvane.llm.storage import discard, stored
from skyvane.llm.words import distinct, run_hashes, text_hashes, texts_of

GROUP = 1000
THRESHOLD = 0.3
_UPPER, _LOWER, _DIGITS = (bytes(range(ord(a), ord(b) + 1)) for a, b in ("AZ", "az", "09"))
_SYMBOLS, _MARKS = b"#*$%&|<>{}[]=\\^~_", b"!?"
N_FEATURES = 11


def features(text: bytes | None) -> list[float]:
    """Figures about a whole text; all are 0 for a null text or one without words."""
    text = text or b""
    hashes = text_hashes(text)
    if not len(hashes):
        return [0.0] * N_FEATURES
    n, size = len(hashes), len(text)
    share = lambda characters: (size - len(text.translate(None, characters))) / size
    runs = run_hashes(hashes, 3)
    lines = [line for line in text.split(b"\n") if line.strip()]
    upper, lower = share(_UPPER), share(_LOWER)
    return [
        np.log1p(n),
        (size - n) / n / 10,
        min(1.0, size * share(_SYMBOLS) / n),
        min(1.0, size * share(_MARKS) / n),
        upper / (upper + lower) if upper + lower else 0.0,
        share(_DIGITS),
        1 - len(distinct(runs)) / len(runs) if len(runs) else 0.0,
        1 - len(distinct(hashes)) / n,
        1 - len(set(lines)) / len(lines),
        min(1.0, n / len(lines) / 100),
        sum(line.rstrip().endswith((b".", b"!", b"?", b'"', b":")) for line in lines) / len(lines),
    ]


@F.arrow_udf(ArrayType(DoubleType()))
def _features(texts: pa.Array) -> pa.Array:
    return pa.array([features(t) for t in texts_of(texts)], pa.list_(pa.float64()))


@dataclass(frozen=True)
class QualityRanker:
    """Learned weights; `score` is a column between 0 and 1, of `THRESHOLD` where the quantile lies."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    quantile: float

    def rank(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) / self.scale @ self.weights

    def probability(self, x: np.ndarray) -> np.ndarray:
        shifted = self.rank(x) - self.quantile + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(shifted, -500, 500)))

    def score(self, text: str) -> F.Column:
        """The score of a text column; a null text scores as an empty one."""

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            x = np.array([features(t) for t in texts_of(texts)]).reshape(-1, N_FEATURES)
            return pa.array(self.probability(x))

        return score(F.col(text))


def _comparing(mean: np.ndarray, scale: np.ndarray, weights: np.ndarray):
    """Sums over all pairs of a good and a bad document of one group: their number, the loss's slope and its curvature."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + N_FEATURES + N_FEATURES**2)
        for batch in batches:
            for values in batch.column(0):
                rows = values.values.to_numpy().reshape(-1, 1 + N_FEATURES)
                z, is_good = (rows[:, 1:] - mean) / scale, rows[:, 0] == 1
                good, bad = z[is_good], z[~is_good]
                wrong = 1 / (1 + np.exp(np.clip(np.subtract.outer(good @ weights, bad @ weights), -500, 500)))
                unsure = wrong * (1 - wrong)
                slope = bad.T @ wrong.sum(axis=0) - good.T @ wrong.sum(axis=1)
                across = good.T @ unsure @ bad
                curve = (good.T * unsure.sum(axis=1)) @ good + (bad.T * unsure.sum(axis=0)) @ bad - across - across.T
                total += np.concatenate([[wrong.size], slope, curve.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["sums"])

    return compared


def fit_pairs(groups: DataFrame, mean: np.ndarray, scale: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights that minimise the logistic loss on differences between good and bad documents.

    `groups` has a column `rows`: for each document of a group its label, 1 or 0, and its features. Every
    document meets all those of the other kind in its group. Tasks return sums of fixed size.
    """
    weights = np.zeros(N_FEATURES)
    for _ in range(30):
        sums = groups.select("rows").mapInArrow(_comparing(mean, scale, weights), "sums array<double>").toArrow()
        n, *sums = np.sum(sums["sums"].to_pylist(), axis=0)
        if not n:
            break
        slope = penalty * weights + np.array(sums[:N_FEATURES]) / n
        curve = np.reshape(sums[N_FEATURES:], (N_FEATURES, N_FEATURES)) / n + penalty * np.eye(N_FEATURES)
        step = np.linalg.solve(curve, slope)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> QualityRanker:
    """Learns from all labelled documents: 1 is good, 0 is bad; other labels and null ids are left out.

    Documents are compared in groups of about `GROUP`, which a hash of the id forms. The threshold is
    the score quantile at the share of bad documents, to a 100,000th of all. An id with both labels
    counts as bad. With one kind of document only there is nothing to prefer, and no labelled document
    gives a ranker that scores all texts alike.
    """
    known = labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).alias("label"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = with_partner_flag(texts, F.xxhash64("id"), known, F.xxhash64("id"), "possible").filter("possible")
    rows = stored(texts.select("id", _features("text").alias("x")).join(known, "id"))

    x = [F.get("x", F.lit(i)) for i in range(N_FEATURES)]
    n, n_bad, *moments = rows.agg(F.count("*"), F.count_if(F.col("label") == 0), *map(F.avg, x), *map(F.stddev_pop, x)).first()
    if not 0 < n_bad < n:
        discard(rows)
        return QualityRanker(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES), 0.0)
    mean, scale = np.array(moments[:N_FEATURES]), np.array(moments[N_FEATURES:]) + 1e-6
    group = F.pmod(F.xxhash64("id", F.lit("group")), F.lit(-(-n // GROUP)))
    labelled = F.concat(F.array(F.col("label").cast("double")), "x")
    groups = stored(rows.groupBy(group.alias("group")).agg(F.flatten(F.collect_list(labelled)).alias("rows")))
    weights = fit_pairs(groups, mean, scale)
    rank = sum((v - float(m)) * float(w / s) for v, m, s, w in zip(x, mean, scale, weights, strict=True))
    around = [(n_bad - 0.5) / n, (n_bad + 0.5) / n]
    quantile = np.mean(rows.agg(F.percentile_approx(rank, around, 100_000)).first()[0])
    discard(rows, groups)
    return QualityRanker(mean, scale, weights, float(quantile))
