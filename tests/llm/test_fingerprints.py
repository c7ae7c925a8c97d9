"""SimHash groups against a comparison of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from skyvane.llm.fingerprints import GrayIndex, fingerprint, fingerprint_groups, gray_rank, near_fingerprints


def by_hand(text: str | None) -> int:
    words = (text or "").lower().split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(codes: dict[int, int]) -> dict[int, int]:
    found = {i: i for i in codes}
    for _ in codes:
        before = dict(found)
        for i in codes:
            for j in codes:
                if (codes[i] ^ codes[j]).bit_count() <= 2:
                    found[i] = min(found[i], found[j])
        if found == before:
            return found
    return found


def test_gray_ranks_of_successive_codes():
    codes = np.arange(1000, dtype=np.uint64)
    assert (gray_rank(codes ^ (codes >> np.uint64(1))) == codes).all()


def test_index_finds_every_near_fingerprint():
    rng = random.Random(1)
    codes = [rng.getrandbits(64) for _ in range(40)]
    codes += [code ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for code in codes for _ in range(20)]
    codes = np.unique(np.array(codes, np.uint64))
    a, b = GrayIndex(codes).search(codes, 2)
    near = np.bitwise_count(codes[:, None] ^ codes) <= 2
    assert sorted(zip(a.tolist(), b.tolist(), strict=True)) == sorted((int(codes[i]), int(codes[j])) for i, j in np.argwhere(near))


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(7)
    texts = [None, "", " \n", "One", "one two", "one  TWO", "été été été été"]
    for _ in range(12):
        words = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([60, 300]))]
        for edits in (0, 0, 1, 1, 2, 5):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    docs = dict(zip(rng.sample(range(1000), len(texts)), texts, strict=True))
    codes = {i: by_hand(text) for i, text in docs.items()}
    assert all(fingerprint(text and text.encode()) == codes[i] for i, text in docs.items())
    rows = fingerprint_groups(spark.createDataFrame([(i, t, i) for i, t in docs.items()], "doc_id long, text string, node long")).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in rows} == {i: (codes[i], c) for i, c in components(codes).items()}
    assert fingerprint_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_links_across_many_ranges(spark, monkeypatch):
    monkeypatch.setattr("skyvane.llm.fingerprints.RANGE", 10)
    rng = random.Random(3)
    codes = {rng.getrandbits(64) for _ in range(60)}
    codes |= {code ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for code in codes for _ in range(4)}
    signed = [(code - 2**64 if code >> 63 else code,) for code in codes]
    links = near_fingerprints(spark.createDataFrame(signed, "node long")).collect()
    found = {code: code for code in codes}
    for _ in range(8):
        for r in links:
            a, b = r.a % 2**64, r.b % 2**64
            found[a] = found[b] = min(found[a], found[b])
    assert found == components(dict(zip(codes, codes, strict=True)))
