"""Quality rules that clean a text line by line and then judge what is left of it."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from skyvane.llm.words import run_hashes, word_hashes

MIN_WORDS = 50
MAX_REPEATED = 0.5
MAX_REMOVED = 0.5
# Shorter lines are not taken for lines of a wrapped paragraph.
MIN_WRAPPED = 40
SYMBOLS = b"#*$%&|<>"
# Phrases of lines that are not part of a text, in lower case.
BOILERPLATE = (
    b"accept cookies", b"all rights reserved", b"click here", b"cookie policy", b"enable javascript", b"licensed under",
    b"log in to", b"privacy policy", b"sign up", b"subscribe to", b"terms of service", b"terms of use",
)
_SEPARATORS = frozenset((b"|", b">", b"/", b"-", b"\xc2\xbb", b"\xc2\xb7", b"\xe2\x80\xa2", b"\xe2\x80\xba"))
_TERMINAL = (b".", b"!", b"?", b":", b";", b'"', b"'", b")", b"]", b"\xe2\x80\xa6", b"\xe2\x80\x9d", b"\xc2\xbb", b"\xe3\x80\x82")
_MARKS = (b"!", *(bytes([symbol]) for symbol in SYMBOLS))
_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_removed_words")
_RESULT = f"struct<{', '.join(f'{name}: bigint' for name in _FIELDS)}, text: string>"


def continued_lines(lines: list[bytes]) -> set[int]:
    """The places of lines that the next one continues, because a paragraph is wrapped there.

    A line is continued if the next begins in lower case, or if its first word would not have
    fitted. In a run of adjacent lines, four fifths must be continued or end like a sentence, so
    lists of titles don't count as paragraphs.
    """
    found: set[int] = set()
    for blank, run in itertools.groupby(range(len(lines)), key=lambda i: not lines[i].strip()):
        if blank:
            continue
        places = list(run)
        texts = [lines[i].rstrip().decode() for i in places]
        width = max((len(text) for text in texts if " " in text.strip()), default=0)
        continued, ended = set(), 0
        for i, text, after in zip(places, texts, texts[1:], strict=False):
            first = (after.lstrip("> \t").split() or [""])[0]
            if len(text) >= MIN_WRAPPED and (first[:1].islower() or len(text) + 1 + len(first) > 0.9 * width):
                continued.add(i)
            else:
                ended += lines[i].rstrip().endswith(_TERMINAL)
        if 5 * (len(continued) + ended) >= 4 * (len(places) - 1):
            found |= continued
    return found


def failed_rule(line: bytes, continued: bool = False) -> str | None:
    """The rule that a line with words fails: `boilerplate`, `navigation`, `punctuation`, or none.

    Boilerplate holds one of the known phrases among at most 40 words. Navigation has a separator
    for every fifth word. Punctuation is wrong if a line of 3 to 20 words does not end like a
    sentence and is not `continued` by the next line, or if symbols or exclamation marks follow
    every third word.
    """
    words = line.split()
    n = len(words)
    if n <= 40 and any(phrase in line.lower() for phrase in BOILERPLATE):
        return "boilerplate"
    if n >= 5 and 5 * sum(word in _SEPARATORS for word in words) >= n:
        return "navigation"
    marks = sum(word.endswith(_MARKS) for word in words)
    if n >= 3 and (3 * marks >= n or n <= 20 and not continued and not words[-1].endswith(_TERMINAL)):
        return "punctuation"
    return None


def _figures(text: bytes, code_points: int) -> tuple:
    words = text.split()
    runs = run_hashes(word_hashes(words), 3)
    _, run, times = np.unique(runs, return_inverse=True, return_counts=True)
    repeated = np.zeros(len(words), bool)
    for k in range(3 if len(runs) else 0):
        repeated[k : len(runs) + k] |= times[run] > 1
    seen, kept, copies, removed = set(), [], 0, 0
    lines, continued = text.split(b"\n"), None
    for i, line in enumerate(lines):
        if not line.strip():
            kept.append(line)
            continue
        copies += line in seen
        seen.add(line)
        failed = failed_rule(line)
        if failed == "punctuation":
            continued = continued_lines(lines) if continued is None else continued
            failed = failed_rule(line, i in continued)
        if failed:
            removed += len(line.split())
        else:
            kept.append(line)
    between = len(text) - sum(map(len, words))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return len(words), code_points - between, symbols, copies, int(repeated.sum()), removed, b"\n".join(kept)


def cleaned_lines(text: str) -> Column:
    """Figures about a text column, and the text without the lines that fail a rule, as a struct.

    `n_words` (split by ASCII white space), `word_chars` (their code points), `n_symbols`,
    `n_dup_lines` (lines with a word that equal an earlier one), `n_repeat_words` (words in runs of
    three that occur again), `n_removed_words` and `text`. A null text is an empty one.
    """

    @F.arrow_udf(_RESULT)
    def cleaned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [_figures((t or "").encode(), len(t or "")) for t in texts.to_pylist()]
            columns = list(zip(*rows, strict=True)) if rows else [()] * 7
            numbers = [pa.array(c, pa.int64()) for c in columns[:-1]]
            yield pa.StructArray.from_arrays([*numbers, pa.array(columns[-1], pa.binary()).cast(pa.string())], [*_FIELDS, "text"])

    return cleaned(F.col(text))


def base_failed(figures: str) -> Column:
    """Whether a text is shorter than `MIN_WORDS`, or more than half of its words repeat."""
    n = F.col(f"{figures}.n_words")
    return (n < MIN_WORDS) | (F.col(f"{figures}.n_repeat_words") > MAX_REPEATED * n)


def keeps_enough(figures: str) -> Column:
    """Whether the line rules left at least half of a text's words."""
    return F.col(f"{figures}.n_removed_words") <= MAX_REMOVED * F.col(f"{figures}.n_words")
