"""Corpus operators against brute force, round trips and held-out labels, on small built rows.

All texts, contact details, credentials and chat turns in this file are made up for the tests.
"""

from __future__ import annotations

import datetime
import itertools
import math
import os
import random
import re
import textwrap
import weakref
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyvane.llm.chat import formatted, trained_text, turns_of
from skyvane.llm.components import connected_components
from skyvane.llm.decontamination import contamination, decontaminated
from skyvane.llm.language_model import corpus_scores
from skyvane.llm.line_rules import base_failed, cleaned_lines, keeps_enough
from skyvane.llm.main_text import main_text
from skyvane.llm.near_duplicates import deduplicated, near_duplicates
from skyvane.llm.packing import fitting, pack, sequences, token_encoder
from skyvane.llm.personal_data import _anchors, find_spans, personal_spans, redacted
from skyvane.llm.quality import fit_quality
from skyvane.llm.url_lists import judged_captures
from skyvane.llm.words import text_hashes

DOCS = "doc_id long, text string"
WORDS = [a + b + c for a, b, c in itertools.product("bdfglm", "aeiou", "nrst")]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n)).capitalize() + "."


def pairs_of(text: str) -> set:
    words = text.lower().split()
    return set(zip(words, words[1:], strict=False)) if len(words) > 1 else set(map(tuple, [words] if words else []))


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        words = prose(rng, 80).split()
        for edits in (0, 0, 1, 3, 6, 12):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edited" + str(rng.randrange(10**6))
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "one", "ONE", "one two", "one two"]
    ids = rng.sample(range(1000), len(texts))
    component = {i: i for i in ids}
    sets = [pairs_of(t or "") for t in texts]
    for _ in range(4):
        for (i, a), (j, b) in itertools.permutations(zip(ids, sets, strict=True), 2):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                component[i] = component[j] = min(component[i], component[j])
    rows = near_duplicates(spark.createDataFrame(list(zip(ids, texts, strict=True)), DOCS), width=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), component[i], component[i] == i) for i, s in zip(ids, sets, strict=True)
    }


def test_pairs_at_the_threshold_are_linked_when_their_signatures_agree_rarely(spark):
    # Chosen by trial: each pair shares 80 of 100 word pairs, but only 36 to 39 of 64 signature coordinates.
    docs = []
    for name in (5598, 19187, 24255, 50179):
        words = [f"{name}x{i}" for i in range(101)]
        docs += [(name, " ".join(words[:91])), (name + 1, " ".join(words[:81] + words[91:]))]
    found = near_duplicates(spark.createDataFrame(docs, DOCS), width=2).collect()
    assert {r.doc_id: r.component_id for r in found} == {i + k: i for i in (5598, 19187, 24255, 50179) for k in (0, 1)}


def test_deduplicated_keeps_columns_and_one_row_of_each_group(spark):
    text = prose(random.Random(1), 30)
    rows = [(1, text, 5), (1, text, 5), (2, text, 6), (3, None, 7), (4, None, 8), (None, "a b c", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_shingles int")
    kept = deduplicated(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted([rows[0], *rows[3:]], key=str)
    assert deduplicated(docs.limit(0)).count() == 0


def test_components_of_a_path_and_a_star(spark):
    edges = [(i + 1, i) for i in range(20, 60)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 20 for i in range(20, 61)} | {i: 100 for i in range(100, 130)}


def test_contamination_counts_words_of_overlapping_windows(spark):
    rng = random.Random(5)
    item = prose(rng, 20)
    short = "Tiny item, five words here"
    benchmark = spark.createDataFrame([("a", item), ("b", item), ("c", short), ("d", None), ("e", "?!")], "item_id string, text string")
    long = prose(rng, 2000)
    docs = [
        (1, f"Before that, {item.upper()} after"), (2, f"{long} {item} {long}"), (3, "tiny ITEM five: words HERE"), (4, prose(rng, 40)),
        (5, None), (6, ""), (None, short), (7, " ".join(item.split()[:12])),
    ]
    found = {r.doc_id: r for r in contamination(spark.createDataFrame(docs, DOCS), benchmark).collect()}
    assert {k: (r.n_words, r.n_hit, r["items"], r.contaminated) for k, r in found.items()} == {
        1: (23, 20, ["a", "b"], True), 2: (4020, 20, ["a", "b"], False), 3: (5, 5, ["c"], True), 4: (40, 0, [], False),
        5: (0, 0, [], False), 6: (0, 0, [], False), None: (5, 5, ["c"], True), 7: (12, 0, [], False),
    }
    table = spark.createDataFrame(docs, DOCS)
    assert {r.doc_id for r in decontaminated(table, benchmark).collect()} == {2, 4, 5, 6, 7}
    cut = {r.doc_id: r.text for r in decontaminated(table, benchmark, remove="spans").collect()}
    assert cut[1] == "Before that, after" and cut[2] == f"{long} {long}" and cut[3] == "" and cut[4] == docs[3][1]
    assert decontaminated(table, benchmark.limit(0)).count() == len(docs)


def test_contamination_equals_a_direct_search(spark):
    rng = random.Random(21)
    # Few different words, so that runs often begin like a window and go on otherwise.
    text = lambda n: " ".join(rng.choice(["ab", "Ab", "c", "d1", "é"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 3, 5, 12, 13, 14, 40]) if i % 9 else 30)) for i in range(60)] + [(None, text(15))]
    items = [(i, t) for i, t in items if len(t.split()) > 4]
    docs = [(i, text(rng.choice([0, 2, 12, 30, 300]))) for i in range(80)]
    docs += [(100 + i, f"{text(980 + i)} {items[i][1]} {text(5)}") for i in range(20)]
    lower = lambda t: t.replace("A", "a").split()
    windows = [(i, tuple(w[k : k + 13])) for i, t in items for w in [lower(t)] for k in range(max(1, len(w) - 12))]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, hit_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in contamination(table, benchmark).collect()}
    for i, t in docs:
        words, hit, seen = lower(t), set(), set()
        places = {}
        for width in {len(w) for _, w in windows}:
            for k in range(len(words) - width + 1):
                places.setdefault(tuple(words[k : k + width]), []).append(k)
        for item, window in windows:
            for k in places.get(window, ()):
                hit.update(range(k, k + len(window)))
                seen |= {str(item)} - {"None"}
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(words), len(hit), sorted(seen))
    clean = decontaminated(table, benchmark)
    assert clean.columns == table.columns and {r.doc_id for r in clean.collect()} == {i for i, r in found.items() if not r.contaminated}
    assert decontaminated(table, benchmark, remove="spans").count() == len(docs)
    assert contamination(table.limit(0), benchmark).count() == 0


def test_personal_spans_and_redaction(spark):
    text = (
        "é mail ann.lee@mail.example.org, host 10.0.0.255 not 10.0.0.256, card 4111-1111 1111 1111 not 4111111111111112, "
        'call +1 (555) 010-9999; token = "a1b2c3d4e5" see https://ann:pw1@example.org/x. The account is old.'
    )
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "a@b@c.d@e.f 1.2.3.4.5.6.7.8")], DOCS)
    rows = {r.doc_id: r for r in docs.withColumn("spans", personal_spans("text")).withColumn("clean", redacted("text", "spans")).collect()}
    assert [(s.kind, text[s.start : s.end]) for s in rows[1].spans] == [
        ("email", "ann.lee@mail.example.org"), ("ip", "10.0.0.255"), ("card", "4111-1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
        ("account", "a1b2c3d4e5"), ("login_url", "https://ann:pw1@example.org/x"), ("email", "pw1@example.org"),
    ]
    assert "<EMAIL>, host <IP> not 10.0.0.256, card <CARD> not" in rows[1].clean and rows[1].clean.endswith("<LOGIN_URL>. The account is old.")
    assert (rows[2].spans, rows[2].clean, rows[3].spans, rows[3].clean) == ([], None, [], "")
    assert [rows[4].text[s.start : s.end] for s in rows[4].spans] == ["b@c.d", "1.2.3.4", "5.6.7.8"]


def test_pipeline_finds_and_redacts_in_one_pass(spark, capsys):
    import corpus_pipeline

    # The address and the host are made up for the test.
    texts = ["é ann@mail.example on 10.0.0.1, https://ann:pw1@example.org/x", None, "", "nothing here"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    clean = corpus_pipeline.redact_personal_data(spark, docs, "")
    expected = docs.withColumn("spans", personal_spans("text")).select("doc_id", redacted("text", "spans").alias("text"))
    assert sorted(clean.collect()) == sorted(expected.collect())
    capsys.readouterr()
    clean.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_announced_values_are_found_to_their_end():
    # All values are made up for the test.
    key, token = "Zk9+/" * 40 + "==", "eyJhbGciOi.eyJzdWIiOi" + "Qx7" * 30 + ".s_g-n"
    found = {
        f"secret_key={key} x": key, f"token: Bearer {token}, next": f"Bearer {token}", f'"token":"{token}","a":"b"': token,
        'password: "correct horse, battery"': "correct horse, battery", "Password=it's!me&you now": "it's!me&you", "api key: swordfish.": "swordfish",
        "IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFF": "DE89 3704 0044 0532 0130 00", "iban: GB82WEST12345698765432.": "GB82WEST12345698765432",
        "Account Number 12345678 and": "12345678", "SSN 123-45-6789.": "123-45-6789", "passport no. C01X00T47": "C01X00T47",
        "account: 1234 5678 9012 is": "1234 5678 9012", "user id: ann-lee-1984": "ann-lee-1984",
    }
    anchors = _anchors()
    accounts = lambda text: [text[s:e] for s, e, kind in find_spans(text, anchors) if kind == "account"]
    assert {text: accounts(text) for text in found} == {text: [value] for text, value in found.items()}
    for text in ("IBAN DE88 3704 0044 0532 0130 00", "my account 2024 was", "password = ''", "a secret place", "account balance 12345678"):
        assert accounts(text) == []


def test_code_and_prose_hold_no_credentials():
    anchors = _anchors()
    for text in (
        "def login(user: str, password: str) -> None:", "token = tokenizer.next_token()", "api_key = os.environ['KEY']", "password=config.password,",
        "The secret: never give up on it", "secret: practice makes perfect", "if token == other: pass", "<input type=password name=user>", "token: int = 3",
    ):
        assert [span for span in find_spans(text, anchors) if span[2] == "account"] == [], text


def test_base_spans_equal_plain_expressions():
    rng, anchors = random.Random(17), _anchors()
    email, ip = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", r"[0-9]+(?:\.[0-9]+){3}"
    card, phone = r"[0-9](?:[ -]?[0-9])+", r"\+[0-9][ ().0-9-]+[0-9]"
    digits = lambda value: re.sub("[^0-9]", "", value)
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    checks = {
        "email": (email, lambda v: True), "ip": (ip, lambda v: all(int(part) <= 255 for part in v.split("."))),
        "card": (card, lambda v: 12 <= len(digits(v)) <= 19 and luhn(digits(v))), "phone": (phone, lambda v: 9 <= len(digits(v)) <= 15),
    }
    for _ in range(20_000):
        text = "".join(rng.choices(["a", "é", "@", ".", "-", " ", "+", "(", "1", "25", "0", "4111111111111111", "10.0.0.1"], k=rng.randrange(25)))
        expected = [(m.start(), m.end(), kind) for kind, (pattern, valid) in checks.items() for m in re.finditer(pattern, text) if valid(m[0])]
        assert sorted(span for span in find_spans(text, anchors) if span[2] in checks) == sorted(expected), text


def test_many_cues_and_spans_take_linear_time(spark):
    # An opening quote that nothing closes, and a long list of addresses that are made up for the test.
    text = "token:“a " * 100_000 + "ann@mail.example " * 100_000
    docs = spark.createDataFrame([(1, text)], DOCS).withColumn("spans", personal_spans("text"))
    assert docs.select(redacted("text", "spans")).first()[0] == "token:“a " * 100_000 + "<EMAIL> " * 100_000


def test_quality_ranks_held_out_documents(spark):
    rng = random.Random(9)
    good = [(i, prose(rng, rng.randrange(30, 300))) for i in range(200)]
    bad = [(i, " ".join(w + "%%%" for w in prose(rng, 60).split())) for i in range(200, 300)]
    docs = spark.createDataFrame([*good, *bad, (900, None), (901, "")], DOCS)
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(300) if i % 3] + [(5, None), (None, 1)], "doc_id long, quality int")
    scores = dict(docs.select("doc_id", fit_quality(docs, labels).score("text").alias("s")).collect())
    assert all((scores[i] >= 0.3) == (i < 200) for i in range(0, 300, 3)) and scores[900] == scores[901]
    assert len({r.s for r in docs.select(fit_quality(docs, labels.limit(0)).score("text").alias("s")).collect()}) == 1


def test_quality_learns_from_every_labelled_document(spark):
    # Only the last 300 ids by hash are bad, so any choice of the first ones by hash would have one kind of label.
    docs = spark.range(20_500).select(F.col("id").alias("doc_id"), F.xxhash64("id").alias("hash"))
    bad = F.col("hash") >= docs.orderBy(F.desc("hash")).limit(300).agg(F.min("hash")).first()[0]
    docs = docs.select("doc_id", F.when(bad, "%%% ### 111 %%%").otherwise("A plain sentence of words.").alias("text"), (~bad).cast("int").alias("quality"))
    scores = docs.withColumn("score", fit_quality(docs, docs).score("text")).groupBy("quality").agg(F.max("score"), F.min("score"))
    (_, worst, _), (_, _, best) = sorted(scores.collect())
    assert worst < best


def test_word_hashes_of_a_text_follow_its_words():
    words = [b"a", b"b", b"ab", b"ba", "\u00e9".encode(), b"x" * 70_000, b"x" * 70_001, b"y" * 65_535]
    order = random.Random(4).choices(range(len(words)), k=300)
    text = b" " + b"".join(words[i] + random.Random(i).choice([b" ", b"\n", b"\t\v", b"\r\n "]) for i in order)
    hashes = text_hashes(text).tolist()
    assert len(hashes) == len(text.split()) and len(set(zip(order, hashes, strict=True))) == len(set(hashes)) == len(words)
    assert not len(text_hashes(b"")) and not len(text_hashes(b" \n" * 50_000))


def test_sequences_are_full_and_hold_every_token_once():
    rng = random.Random(2)
    lengths = [1, 2048, 5000] + [min(9000, int(rng.lognormvariate(6, 1.3)) + 1) for _ in range(900)]
    packed = list(sequences(iter(enumerate(lengths)), 2048))
    assert [sum(p[2] for p in s) for s in packed[:-1]] == [2048] * (len(packed) - 1) and sum(p[2] for p in packed[-1]) <= 2048
    pieces = sorted(p for s in packed for p in s)
    for number, own in itertools.groupby(pieces, key=lambda p: p[0]):
        end = 0
        for _, start, length in own:
            assert start == end and length > 0
            end += length
        assert end == lengths[number]
    assert len(fitting([6, 6, 6], 2, 10)) == 3


def test_packed_ids_are_the_tokenizers(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    texts = ["It's  two  spaces\n\n and\ttabs   odd space ", None, "", "<|endoftext|> été 123 !!", "word " * 3000, "word " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    rows = sorted(pack(docs, f"{folder}/byte_bpe_50k.tiktoken").collect(), key=lambda r: (r.doc_id, r.start))
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    for doc_id, text in enumerate(texts):
        ids = np.frombuffer(b"".join(r.ids for r in rows if r.doc_id == doc_id), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    assert pack(docs.limit(0), f"{folder}/byte_bpe_50k.tiktoken").count() == 0


def test_added_tokens_have_the_tokenizers_ids(spark, tmp_path):
    from tokenizers import Tokenizer

    from skyvane.llm.jobs import packing_report

    texts = ["<|endoftext|>", "one  <|endoftext|>  two\n<|endoftext|><|endoftext|>é\u00a0x", "<|endoftext|", "<|fim|> plain"]
    spark.createDataFrame(list(enumerate(texts)), DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    found = {r.doc_id: (r.doc_tokens, r.ids_crc32) for r in packing_report(spark, str(tmp_path)).collect()}
    ids = [[*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts]
    assert found == {i: (len(own), zlib.crc32(np.array(own, "<u4").tobytes())) for i, own in enumerate(ids)}


def test_very_long_white_space_has_the_tokenizers_ids():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer, encode = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), token_encoder(f"{folder}/byte_bpe_50k.tiktoken")
    texts = [" " * 2_000_000, "a" + "\n" * 2_000_000 + "b", "x." + " \t" * 20_000 + " été\u00a0" + "\u00a0" * 15_000 + "1", "\n" * 9_999 + " a" + " " * 10_000]
    for text, ids in zip(texts, encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_words_are_forgotten_with_the_encoder():
    encode = token_encoder(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    assert len(encode(["some words"])) == 1
    alive = weakref.ref(encode)
    del encode
    assert alive() is None


def test_line_rules_drop_lines_and_judge_the_rest(spark):
    rng = random.Random(4)
    good = prose(rng, 60)
    menu = "Home | News | Sports | Weather | Contact"
    docs = [(1, f"{menu}\n{good}\n\n{good}\nAll rights reserved."), (2, "\n".join([menu] * 12)), (3, None), (4, f"{good} {good}"), (5, f"{good}\n{prose(rng, 90).replace(' ', '### ')}")]
    rows = spark.createDataFrame(docs, DOCS).select("doc_id", cleaned_lines("text").alias("f"))
    found = {r.doc_id: r for r in rows.select("doc_id", "f.*", base_failed("f").alias("failed"), keeps_enough("f").alias("enough")).collect()}
    assert found[1].text == f"{good}\n\n{good}" and found[1].n_dup_lines == 1 and found[1].n_removed_words == 12
    assert found[2].n_dup_lines == 11 and found[2].n_symbols == 48 and found[2].failed and not found[2].enough
    assert (found[3].n_words, found[3].text, found[3].failed) == (0, "", True)
    assert found[4].n_repeat_words == 120 and found[4].failed
    assert not found[5].failed and not found[5].enough


def test_line_rules_keep_wrapped_paragraphs(spark):
    rng = random.Random(6)
    wrapped = ["\n\n".join(textwrap.fill(text, 75) for text in (prose(rng, 130), prose(rng, 90).title(), prose(rng, 20))) for _ in range(2)]
    mail = textwrap.fill(prose(rng, 120), 70, initial_indent="> ", subsequent_indent="> ")
    titles = "\n".join(prose(rng, n)[:-1] for n in (9, 14, 8, 11, 16, 8, 10, 15, 9, 12))
    docs = [*enumerate([*wrapped, mail]), (9, f"Chapter one of the book\n{wrapped[0]}"), (10, titles)]
    found = dict(spark.createDataFrame(docs, DOCS).select("doc_id", cleaned_lines("text")["text"]).collect())
    assert found == dict(enumerate([*wrapped, mail])) | {9: wrapped[0], 10: ""}


def test_conversations_can_be_read_back(spark):
    turns = [
        (1, 0, "user", "a <|end|>\n b"), (1, 1, "assistant", "\\<|start|> $1"), (1, 2, "assistant", ""), (1, 3, "assistant", "<\\|é😀"),
        (1, 4, None, None), (2, 1, "user", "x"), (2, 0, "assistant", "y\\"), (2, 1, "user", "x"), (None, None, "<|text|>", "z<"),
    ]
    rows = formatted(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    found = {r.conv_id: r for r in rows.select("conv_id", "formatted", turns_of("formatted").alias("t"), trained_text("formatted", "loss_spans").alias("loss")).collect()}
    assert [tuple(t) for t in found[1].t] == [(r or "", t or "") for _, _, r, t in turns[:5]]
    assert found[1].loss == "\\<|start|> $1<\\|é😀" and found[1].formatted.count("<|start|>") == 3
    assert [tuple(t) for t in found[2].t] == [("assistant", "y\\"), ("user", "x"), ("user", "x")]
    assert [tuple(t) for t in found[None].t] == [("<|text|>", "z<")]


def test_main_text_leaves_out_everything_around_the_article(spark):
    article = "<article><header><h1>A&amp;B</h1></header><p>First <a href='x'>li</a>nk,<br>\n then&nbsp;more.<p>No.<div class='share social'>Share</div><!-- <p>x --></article>"
    page = (
        "<html><head><title>T</title><script>'<p>no</p>'</script></head><body class='page'><nav><ul><li>Home</ul></nav><div id=cookie-notice>We use cookies.</div>"
        f"{article}<section class='comments'><article>Nice post!</article></section><form><p>Name</p></form><aside>More</aside><footer>&copy;</footer></body></html>"
    )
    plain = "<body><ul><li><a href=a>Home</a><li><a href=b>News</a></ul><p>" + "word " * 40 + "</p><p>" + "text " * 50 + "</p></body>"
    docs = spark.createDataFrame([(1, page), (2, None), (3, "<p"), (4, plain)], DOCS)
    found = dict(docs.select("doc_id", main_text("text")).collect())
    assert found[1] == "A&B\n\nFirst link, then more.\n\nNo." and found[2] == ""
    assert found[4] == ("word " * 40).strip() + "\n\n" + ("text " * 50).strip()


def test_names_about_the_layout_leave_the_article(spark):
    article = "<p>" + "word " * 40 + "</p><p>" + "text " * 50 + "</p>"
    comments = "<div id='comments' class='comments-area'><article class='comment'>Nice post!</article></div>"
    pages = [
        f"<article class='post comments-open'>{article}</article>{comments}", f"<div class='content has-sidebar'><article>{article}</article></div>",
        f"<div class='content has-sidebar'>{article}</div>", f"<main><p>Home</p><div class=sidebar><article class='social'>{article}</article>{comments}</div></main>",
        f"<form id=page><article>{article}</article><footer>Address</footer></form>", f"<article>{article}<div class='relatedPosts'>More</div></article><div class='site-footer'>End</div>",
    ]
    found = dict(spark.createDataFrame(list(enumerate(pages)), DOCS).select("doc_id", main_text("text")).collect())
    expected = ("word " * 40).strip() + "\n\n" + ("text " * 50).strip()
    assert {i: text.removeprefix("Home\n\n") for i, text in found.items()} == dict.fromkeys(range(len(pages)), expected)


def test_captures_are_judged_by_the_entries_of_their_time(spark):
    day = lambda d: datetime.datetime(2025, 1, d)
    entries = [("bad.org", "spam", day(5), True), ("bad.org", "spam", day(9), False), ("a.bad.org", "adult", day(7), True), (None, "spam", day(1), True)]
    captures = [("http://x.a.bad.org:80/p", day(d), d) for d in (4, 5, 8, 9)] + [("https://u@BAD.org", day(8), 1), ("notbad.org", day(8), 2), (None, None, 3), ("http://notbad.org/", day(8), 4)]
    rows = judged_captures(
        spark.createDataFrame(captures, "url string, fetched_at timestamp, lists int"),
        spark.createDataFrame(entries, "host string, list string, changed_at timestamp, listed boolean"),
    ).collect()
    found = {(r.url, r.fetched_at): (r.blocked_by, r.lists) for r in rows}
    assert len(rows) == len(captures) and all(r.blocked == (r.blocked_by is not None) for r in rows)
    assert [found[c[:2]] for c in captures] == [
        (None, []), ("bad.org", ["spam"]), ("a.bad.org", ["adult", "spam"]), ("a.bad.org", ["adult"]), ("bad.org", ["spam"]), (None, []), (None, []), (None, []),
    ]


def test_corpus_scores_equal_a_direct_count(spark):
    texts = ["the cat sat", "The cat ran", "the dog", None, "", "cat", "cat"]
    words = [["", *(t or "").lower().split()] for t in texts]
    single, double = Counter(w for ws in words for w in ws[1:]), Counter(p for ws in words for p in zip(ws, ws[1:], strict=False))
    total, starts = sum(single.values()), sum(len(ws) > 1 for ws in words)

    def score(a, b):
        return math.log(double[a, b] / (single[a] if a else starts)) if double[a, b] > 1 else math.log(0.4 * single[b] / total)

    for row in corpus_scores(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect():
        own = [score(a, b) for a, b in zip(words[row.doc_id], words[row.doc_id][1:], strict=False)]
        assert row.n_words == len(own)
        assert row.mean_log_score == (pytest.approx(sum(own) / len(own)) if own else None)


def test_pipeline_stages_return_documents(spark, sf0001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = corpus_pipeline.stored(stage(spark, docs, sf0001))
        assert result.schema == docs.schema and 0 < result.count() <= before
        docs, before = result, result.count()
    assert not docs.filter(F.col("text").rlike(r"[a-z0-9]@[a-z0-9]+\.example")).count()
    packed = corpus_pipeline.pack_sequences(spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == before
    assert re.fullmatch(r"\d+", str(packed.agg(F.sum("length")).first()[0]))
