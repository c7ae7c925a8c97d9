"""Phrases whose words stand together more often than their parts suggest, per language.

Word sequences are counted in weighted acyclic automata. A path spells a sequence, and the weight of
its state says how often the sequence occurs. Each shard of the corpus builds an automaton from its
sorted sequences and cuts it by prefix; the cuts with the same prefixes are united, with their
weights summed. Only frequent sequences leave the automata. They are joined to their own parts, which
are at least as frequent.

The states of an automaton are written in the order of their paths: the depth of each, the last word
of its path, and its weight.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyvane.llm.storage import stored

MIN_COUNT = 10
# A number of 64 bits holds the places of three words in the vocabulary of a shard.
LONGEST = 3
SHARD_WORDS = 1_000_000
_BITS, _WORD = np.uint64(21), np.uint64(2**21 - 1)
_SLICE = 1_000_000
# Stands for whatever ends a phrase; no byte of UTF-8 text has this value.
_BREAK = b"\xff"
_NORMAL = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz " + _BREAK * 10)
_AUTOMATON = "lang string, range bigint, words binary, depths binary, labels binary, weights binary"
Automaton = tuple[int, bytes, bytes, bytes, bytes]


def _small(numbers: np.ndarray) -> bytes:
    """Whole numbers with as few bytes each as the largest needs."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0)))).tobytes()


def _numbers(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, f"<u{len(data) // count}").astype(np.uint64)


def automata(words: list[bytes], text: np.ndarray, starts: int, ranges: int) -> Iterator[Automaton]:
    """The automaton of a shard, cut by the hash of the first two words of its paths.

    `text` holds places in `words`, zero for a break. Sequences that begin at its first `starts`
    words count.
    """
    order = np.array(sorted(range(len(words)), key=words.__getitem__), np.int64)
    rank = np.empty(len(words), np.uint64)
    rank[order] = np.arange(len(words), dtype=np.uint64)
    # The break sorts last; as zero it can mark the end of a path.
    words = [_BREAK, *(words[i] for i in order[:-1])]
    text = np.where(text == 0, np.uint64(0), rank[text] + np.uint64(1))
    text = np.concatenate([text, np.zeros(LONGEST, np.uint64)])
    paths, path, whole = [], np.zeros(starts, np.uint64), np.ones(starts, bool)
    for depth in range(LONGEST):
        word = text[depth : starts + depth]
        whole = whole & (word > 0)
        path = path | word << _BITS * np.uint64(LONGEST - 1 - depth)
        paths.append(path[whole])
    paths, weights = np.unique(np.concatenate(paths), return_counts=True)

    first, second = paths >> np.uint64(2) * _BITS, paths >> _BITS & _WORD
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
    place = (hashes[first] * np.uint64(0x9E3779B97F4A7C15) ^ hashes[second]) % np.uint64(ranges)
    # Paths of several words need their first state, wherever they are.
    begun = np.unique(place[second > 0] << _BITS | first[second > 0])
    place = np.concatenate([place, begun >> _BITS])
    paths = np.concatenate([paths, (begun & _WORD) << np.uint64(2) * _BITS])
    weights = np.concatenate([weights, np.zeros(len(begun), np.int64)])
    order = np.lexsort((paths, place))
    place, paths, weights = place[order], paths[order], weights[order]

    own = [paths >> np.uint64(2) * _BITS, paths >> _BITS & _WORD, paths & _WORD]
    depths = sum((word > 0).astype(np.uint8) for word in own)
    labels = np.choose(depths - 1, own)
    cuts = np.flatnonzero(np.diff(place)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(place)], strict=True) if len(place) else []:
        used, label = np.unique(labels[start:end], return_inverse=True)
        yield int(place[start]), b" ".join(words[i] for i in used), depths[start:end].tobytes(), _small(label), _small(weights[start:end])


def _shards(ranges: int):
    """Builds automata from (lang, text) rows; holds the words of one shard."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, defaultdict[bytes, int]] = {}
        texts: dict[str, list[np.ndarray]] = {}
        held = 0

        def built(unfinished: str | None) -> Iterator[pa.RecordBatch]:
            """All that is held; of a text that goes on, the last words are kept, since sequences may begin there."""
            nonlocal held
            held = 0
            for lang, parts in list(texts.items()):
                text, words = np.concatenate(parts), list(known[lang])
                starts = max(0, len(text) - LONGEST + 1) if lang == unfinished else len(text)
                rows = list(zip(*automata(words, text, starts, ranges), strict=True))
                if rows:
                    columns = [pa.array([lang] * len(rows[0])), pa.array(rows[0], pa.int64()), *(pa.array(r, pa.binary()) for r in rows[1:])]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "range", "words", "depths", "labels", "weights"])
                rest = [words[i] for i in text[starts:]]
                del known[lang], texts[lang]
                if rest:
                    add(lang, rest)

        def add(lang: str, words: list[bytes]) -> None:
            nonlocal held
            if lang not in known:
                known[lang] = defaultdict(None, {_BREAK: 0})
                known[lang].default_factory = known[lang].__len__
                texts[lang] = []
            texts[lang].append(np.fromiter(map(known[lang].__getitem__, words), np.int64, len(words)))
            held += len(words)

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), strict=True):
                text, start = text.translate(_NORMAL), 0
                while start < len(text):
                    end = text.find(b" ", start + _SLICE)
                    part = text[start:end] if end > 0 else text[start:]
                    start += len(part)
                    add(lang, part.replace(_BREAK, b" \xff ").split())
                    if held >= SHARD_WORDS:
                        yield from built(lang)
                add(lang, [_BREAK])
        yield from built(None)

    return shards


def _united(least: int):
    """Unites the automata of one prefix range and returns the sequences of weight `least` or more, and the sum of all words."""

    def united(part: pa.Table) -> pa.Table:
        known: defaultdict[bytes, int] = defaultdict(None, {_BREAK: 0})
        known.default_factory = known.__len__
        paths: list[list[np.ndarray]] = []
        for words, depths, labels, weights in zip(*(part[c].to_pylist() for c in ("words", "depths", "labels", "weights")), strict=True):
            depths = np.frombuffer(depths, np.uint8)
            own = np.fromiter(map(known.__getitem__, words.split(b" ")), np.uint64)[_numbers(labels, len(depths))]
            # A state's path goes through the last state of each lesser depth before it.
            last = lambda depth: own[np.maximum.accumulate(np.where(depths == depth, np.arange(len(depths)), 0))]
            path = [np.where(depths >= depth, last(depth), np.uint64(0)) for depth in range(1, LONGEST + 1)]
            paths.append([*path, _numbers(weights, len(depths))])
        first, second, third, weights = (np.concatenate(column) for column in zip(*paths, strict=True))
        total = int(weights[second == 0].sum())
        pairs, pair = np.unique(first << np.uint64(32) | second, return_inverse=True)
        states, state = np.unique(pair.astype(np.uint64) << np.uint64(32) | third, return_inverse=True)
        weights = np.bincount(state, weights).astype(np.int64)
        states, weights = states[weights >= least], weights[weights >= least]
        pairs = pairs[states >> np.uint64(32)]
        spelled, low = list(known), np.uint64(2**32 - 1)
        numbers = zip((pairs >> np.uint64(32)).tolist(), (pairs & low).tolist(), (states & low).tolist(), strict=True)
        phrases = [b" ".join(spelled[i] for i in path if i) for path in numbers]
        return pa.table(
            {
                "lang": pa.array([part["lang"][0].as_py()] * (len(phrases) + 1)),
                "phrase": pa.array([b"", *phrases], pa.binary()).cast(pa.string()),
                "n": pa.array([total, *weights.tolist()], pa.int64()),
            }
        )

    return united


def sequence_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = MIN_COUNT) -> DataFrame:
    """(lang, phrase, n) for all sequences of up to `LONGEST` words that occur `least` times or more.

    The rows with an empty phrase add up to the number of all words of their language. There are as
    many prefix ranges as shuffle partitions; each has to fit in a task's memory.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(_shards(ranges), _AUTOMATON).groupBy("lang", "range").applyInArrow(_united(least), "lang string, phrase string, n bigint")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = MIN_COUNT, most: int | None = None) -> DataFrame:
    """Phrases of 2 or 3 words that occur `least` times or more, ranked within their language.

    Words are what spaces and tabs separate, with A-Z in lower case; no phrase goes over `.,;:!?` or
    a line break. Returns lang, `rank`, `phrase`, its occurrences `a`, those of its two parts `l` and
    `r`, all words `n` and `score`, the whole part of a million times a * a / (l * r). Of the ways to
    cut a phrase in two, the one with the lowest score counts, and of equal ones the first. A phrase
    is left out if half of its occurrences or more lie within one longer phrase. `most` keeps only the
    first ranks. Null texts are empty, a null language is `und`. Repeated rows count each time.
    """
    counts = stored(sequence_counts(docs, text_col, lang_col, least))
    totals = counts.filter("phrase = ''").groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = counts.filter("phrase <> ''")
    phrases = frequent.withColumn("words", F.split("phrase", " ")).filter(F.size("words") > 1).withColumnRenamed("n", "a")

    joined = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    cut = lambda k: F.struct(k.alias("k"), joined(F.lit(1), k).alias("left"), joined(k + 1, F.size("words") - k).alias("right"))
    cuts = phrases.select("lang", "phrase", "a", F.explode(F.transform(F.sequence(F.lit(1), F.size("words") - 1), cut)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut.*")
    for part, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    exact = lambda name: F.col(name).cast("decimal(15,0)")
    cuts = cuts.withColumns({"above": F.lit(1_000_000).cast("decimal(7,0)") * exact("a") * exact("a"), "below": exact("l") * exact("r")})
    lowest = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("lowest")
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "lowest.*")

    starts = F.sequence(F.lit(1), F.size("words") - 1)
    within = F.filter(F.flatten(F.transform(starts, lambda s: F.transform(starts, lambda e: F.when(e >= s, joined(s, e - s + 2))))), lambda p: p != F.col("phrase"))
    longer = phrases.select("lang", F.explode(F.array_distinct(within)).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = scored.join(longer, ["lang", "phrase"], "left").filter("longer is null or 100 * longer < 50 * a")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(order))
    ranked = ranked if most is None else ranked.filter(F.col("rank") <= most)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
