"""Collocations against a direct count. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from skyvane.llm import phrases
from skyvane.llm.phrases import collocations


def by_hand(docs: list[tuple[str | None, str | None]], least: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in chosen.items():
            score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if not any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in chosen.items()):
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        total = sum(n for p, n in f.items() if len(p) == 1)
        found += [(lang, i, p.decode(), -a, left, right, total, -s) for i, (s, a, p, left, right) in enumerate(sorted(rows), 1)]
    return sorted(found)


@pytest.mark.parametrize("shard", [1_000_000, 40])
def test_collocations_equal_a_direct_count(spark, monkeypatch, shard):
    rng = random.Random(5)
    words = ["new", "York", "city", "of", "the", "é", "naïve", "ÉTÉ", "x y", "日本", "-", "state"]
    weighted = lambda n: " ".join(rng.choices(words, range(1, 13), k=n))
    docs = [(rng.choice(["en", "de", None, "und"]), "".join(weighted(rng.randrange(1, 9)) + rng.choice([" ", "  ", ". ", "\n", "\t", "?!", "\r\n"]) for _ in range(30))) for _ in range(40)]
    docs += [("en", "New York city hall. " * 15), ("en", None), ("xx", ""), ("de", " .,\n"), ("en", "one long text " * 60)]
    # Small shards and slices end within texts.
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard)
    monkeypatch.setattr(phrases, "_SLICE", shard)
    table = spark.createDataFrame([(*d, 1) for d in docs], "lang string, text string, n int").coalesce(2)
    assert sorted(tuple(r) for r in collocations(table).collect()) == by_hand(docs, 10)
    assert [r["rank"] for r in collocations(table, most=1).collect()] == [1] * 3
    assert collocations(table.limit(0)).count() == 0
