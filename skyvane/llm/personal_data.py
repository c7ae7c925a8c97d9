"""Personal data in texts, found by expanding anchors.

One Aho-Corasick pass over a text finds anchors: at-signs, plus signs, digits, URL schemes and
words that announce an identifier. A small parser for each kind then finds where the value around
an anchor begins and ends and checks it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from skyvane.llm.words import texts_of

# Kinds of spans, in the order in which spans of equal start are listed.
KINDS = ("email", "ip", "card", "phone", "login_url", "account")
BASE_KINDS = KINDS[:4]
# Words that announce a credential, and those that announce a number or another identifier.
SECRET_CUES = ("api key", "api-key", "api_key", "apiKey", "apikey", "passwd", "password", "secret", "token")
NUMBER_CUES = (
    "account", "customer id", "iban", "licence no", "license no", "passport", "social security", "ssn", "tax id", "user id",
)
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"""://[^\s/@:"'<>]+:[^\s/@"'<>]+@[^\s"'<>]*[^\s"'<>.,;)]""")
# A quoted credential ends at its closing quote, any other at white space or a quote that isn't within a word.
_SECRET = re.compile(
    r"""(?:[ _-](?:access[ _-])?key)?\\?["'`]?(?:\s{0,3}[:=>]){1,3}\s{0,3}"""
    r"""(?:"((?:[^"\\\n]|\\.)++)"|'((?:[^'\\\n]|\\.)++)'|`([^`\n]++)`|[“‘]([^“”‘’\n]++)[”’]"""
    r"""|\\?["'`]{0,3}((?:bearer\s|basic\s)?(?:[^\s"'`]|(?<=\w)["'`](?=\w))+))""",
    re.I,
)
# What code has and secrets outside quotes rarely do: brackets, and names joined by dots.
_CODE = re.compile(r"[()\[\]{}<>$]|[A-Za-z_]\w{0,19}(?:\.[A-Za-z_]\w{0,19})+\Z")
_MIXED = re.compile(r"[0-9]|[A-Za-z][!@#%^&*?+=~](?=\w)")
_BEFORE_NUMBER = re.compile(
    r"""([ _-]?(?:number|num|no|nr|id|code)\b)?\.?["'`]?(?:((?:\s{0,3}[:=#>]){1,3})\s{0,3}|\s{1,3}(?:is\s{1,3})?)["'`(]?""", re.I
)
_IBAN = re.compile(r"[A-Za-z]{2}[0-9]{2}(?:[ -]?[A-Za-z0-9]){11,30}")
_NUMBER = re.compile(
    r"(?:[A-Z]{1,3} (?=[0-9]))?(?=[A-Za-z_-]*[0-9])(?:[A-Za-z0-9_-]|[./](?=[0-9]))+(?: [0-9]+(?:[./-][0-9]+)*(?![A-Za-z0-9]))*"
)
_SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for character in "@+0123456789":
        automaton.add_word(character, character if character in "@+" else "digit")
    for scheme in ("http", "https", "ftp", "ssh", "postgres", "mysql", "redis", "amqp"):
        automaton.add_word(f"{scheme}://", "scheme")
    for kind, cues in (("secret", SECRET_CUES), ("number", NUMBER_CUES)):
        for cue in cues:
            for spelling in {cue, cue.upper(), cue.capitalize(), cue.title()}:
                automaton.add_word(spelling, "iban" if cue == "iban" else "id" if cue.endswith((" id", " no")) else kind)
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(value: str) -> str:
    return "".join(c for c in value if "0" <= c <= "9")


def _email(text: str, at: int, free: int) -> tuple[int, int] | None:
    start = at
    while start > free and text[start - 1] in _LOCAL_PART:
        start -= 1
    domain = _DOMAIN.match(text, at + 1) if start < at else None
    return (start, domain.end()) if domain else None


def _iban_end(text: str, start: int) -> int | None:
    """Where the longest run of whole words ends that is an IBAN by its check digits."""
    shaped = _IBAN.match(text, start)
    end = shaped.end() if shaped else start
    while end > start:
        if not text[end : end + 1].isalnum():
            value = "".join(c for c in text[start:end] if c not in " -")
            if len(value) < 15:
                break
            if int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1:
                return end
        end -= 1
        while text[end - 1] in " -":
            end -= 1
    return None


def _looks_secret(value: str, last: bool) -> bool:
    """Whether a value outside quotes is a credential rather than code or prose.

    It has 6 characters or more and a digit, or a symbol within it. A plain word of 8 letters or more
    will do where it is the last one of its line.
    """
    if len(value) < 6 or _CODE.search(value):
        return False
    return bool(_MIXED.search(value)) or (last and len(value) >= 8 and value.isalpha())


def _identifier(text: str, at: int, cue: str) -> tuple[int, int] | None:
    """The value that a cue ending before `at` announces.

    A credential follows a colon or an equals sign. In quotes it may be any text, elsewhere it has to
    look like one, and a comma or full stop at its end is left out. Other values are IBANs or hold digits: 4, or 6 where only white space leads to them.
    """
    if cue == "secret" and (m := _SECRET.match(text, at)):
        start, end = m.span(m.lastindex)
        if m.lastindex == 5:
            end = start + len(m[5].rstrip(".,;\\"))
            last = text[m.end() : m.end() + 1] in ("", "\n", "\r")
            if not _looks_secret(text[start:end].split()[-1] if start < end else "", last):
                return None
        return (start, end) if start < end else None
    before = _BEFORE_NUMBER.match(text, at)
    if not before:
        return None
    if end := _iban_end(text, before.end()):
        return before.end(), end
    m = None if cue == "iban" else _NUMBER.match(text, before.end())
    least = 4 if before[1] or before[2] or cue == "id" else 6
    return (m.start(), m.start() + len(m[0].rstrip("_-"))) if m and len(_digits(m[0])) >= least else None


def find_spans(text: str, anchors: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each span, by start and then by the order of `KINDS`.

    Within a kind, spans are the leftmost ones that don't overlap. A value of the right shape that
    fails its check is passed over as a whole.
    """
    found: list[tuple[int, int, int]] = []
    free = dict.fromkeys(KINDS, 0)

    def add(kind: str, start: int, end: int, valid: bool = True) -> None:
        free[kind] = end
        if valid:
            found.append((start, KINDS.index(kind), end))

    digit_before = -2
    for end, anchor in anchors.iter(text):
        if anchor == "digit":
            starts_run, digit_before = digit_before != end - 1, end
            if starts_run and end >= free["ip"] and (m := _IP.match(text, end)):
                add("ip", end, m.end(), all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")))
            if starts_run and end >= free["card"] and (m := _CARD.match(text, end)):
                digits = _digits(m[0])
                add("card", end, m.end(), 12 <= len(digits) <= 19 and luhn(digits))
        elif anchor == "@":
            if end >= free["email"] and (span := _email(text, end, free["email"])):
                add("email", *span)
        elif anchor == "+":
            if end >= free["phone"] and (m := _PHONE.match(text, end)):
                add("phone", end, m.end(), 9 <= len(_digits(m[0])) <= 15)
        elif anchor == "scheme":
            if end >= free["login_url"] and (m := _LOGIN.match(text, end - 2)):
                start = end - 2
                while start > free["login_url"] and text[start - 1].isalpha():
                    start -= 1
                add("login_url", start, m.end())
        elif end >= free["account"] and (span := _identifier(text, end + 1, anchor)):
            add("account", *span)
    return [(start, end, KINDS[rank]) for start, rank, end in sorted(found)]


def personal_spans(text: str) -> Column:
    """Spans (kind, start, end) of personal data in a text column, by start and then by `KINDS`.

    Positions count code points and `end` is exclusive. A null or empty text has none.
    """

    @F.arrow_udf(_SPANS)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        anchors = _anchors()
        for texts in batches:
            rows = (find_spans((text or b"").decode(), anchors) for text in texts_of(texts))
            yield pa.array([[{"kind": k, "start": s, "end": e} for s, e, k in row] for row in rows], _SPAN_TYPE)

    return spans(F.col(text))


def redacted(text: str, spans: str | None = None) -> Column:
    """A text column with each span replaced by its kind in capitals, as in `<EMAIL>`.

    Where spans overlap, the one that starts first names the replacement of all the text they cover.
    Without `spans`, those of `personal_spans` are found and replaced in one pass, so that each text
    goes to one Python worker, once.
    """
    if spans is None:

        @F.arrow_udf("string")
        def found_and_clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            anchors = _anchors()
            for texts in batches:
                rows = (t if t is None else t.decode() for t in texts_of(texts))
                yield pa.array([_without(t, find_spans(t, anchors)) if t else t for t in rows], pa.string())

        return found_and_clean(F.col(text))

    @F.arrow_udf("string")
    def clean(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = ([(s["start"], s["end"], s["kind"]) for s in row or []] for row in found.to_pylist())
        return pa.array([_without(text, spans) for text, spans in zip(texts.to_pylist(), rows, strict=True)], pa.string())

    return F.when(F.size(spans) > 0, clean(F.col(text), F.col(spans))).otherwise(F.col(text))


def _without(text: str | None, spans: list[tuple[int, int, str]]) -> str | None:
    if not text or not spans:
        return text
    parts, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            parts += text[done:start], f"<{kind.upper()}>"
        done = max(done, end)
    return "".join([*parts, text[done:]])
