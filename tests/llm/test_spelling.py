"""Spelling variants against a comparison of all pairs of words. All words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from skyvane.llm.spelling import merged_lists, spelling_variants, word_runs


def edits(word: str) -> set[str]:
    letters = "abeélnrst"
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    changed = {a + b[1:] for a, b in cuts if b} | {a + c + b[k:] for a, b in cuts for c in letters for k in (0, 1)}
    return changed - {word}


def by_hand(occurrences: list[str | None]) -> dict[str, tuple]:
    n = {w: k for w, k in Counter(occurrences).items() if w and len(w) >= 7 and k >= 2}
    near = {w: sorted(edits(w) & n.keys(), key=lambda v: (-n[v], v)) for w in n}
    form = {w: near[w][0] for w in n if near[w] and n[near[w][0]] >= 10 * n[w]}
    found = {}
    for word in n:
        root = word
        while root in form:
            root = form[root]
        found[word] = (form.get(word), root, n[word], len(near[word]), n.get(form.get(word)))
    return found


def misspelt(rng: random.Random) -> list[str | None]:
    words: list[str | None] = [None, "", "short", "short", "onceonly"]
    for _ in range(25):
        word = "".join(rng.choice("abeélnrst") for _ in range(rng.randrange(7, 12)))
        words += [word] * rng.choice([2, 40, 300])
        for _ in range(6):
            word = rng.choice(sorted(edits(word)))
            words += [word] * rng.choice([1, 2, 3, 25])
    words += ["absentees"] * 400 + ["absentes"] * 30 + ["absntes"] * 3
    return words + ["aaaaaaa"] * 30 + ["aaaaaaaa"] * 3 + ["aaaaaaab"] * 2 + ["baaaaaaaa"] * 3


def test_variants_equal_a_comparison_of_all_pairs(spark):
    words = misspelt(random.Random(11))
    rows = spelling_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int")).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == by_hand(words) and len({r.word for r in rows}) == len(rows)
    assert any(r.root not in (r.word, r.form) for r in rows)
    assert spelling_variants(spark.createDataFrame([(None,)], "word string")).count() == 0


def test_words_one_edit_apart_share_a_list():
    rng = random.Random(2)
    for _ in range(200):
        frequent = {"".join(rng.choice("ab") for _ in range(3)) for _ in range(4)}
        word = "".join(rng.choice("ab") for _ in range(rng.randrange(4, 12)))
        own = {name for name, longer in merged_lists(word, frequent) if not longer}
        for other in edits(word):
            if len(other) >= len(word):
                assert own & {name for name, longer in merged_lists(other, frequent) if longer == (len(other) > len(word))}


def test_word_runs(spark):
    docs = spark.createDataFrame([("Été, ÀB-cd9x",), (None,)], "text string")
    assert [r[0] for r in docs.select(word_runs("text")).collect()] == [["Été", "Àb", "cd", "x"], []]
    assert docs.select(word_runs("text", 3)).first()[0] == ["Été"]
