"""Packing of tokenised documents into training sequences of equal length.

Windows of a document that fill a sequence are sequences of their own. What is left is gathered in
groups and spread over the group's sequences by Karmarkar-Karp multiway differencing, which merges
partial partitions with opposing imbalances until one near-equal partition is left. The small gaps
that remain are filled with cuts of the documents that follow.
"""

from __future__ import annotations

import base64
import functools
import heapq
import re
from array import array
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

GROUP = 32
MARGIN = 64
# Words that a task remembers; they take some 100 MB.
MAX_CACHED_CHUNKS = 500_000
# How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CHUNK = re.compile(r"[ \t\n\r]*[^ \t\n\r]+|[ \t\n\r]+")
_OTHER_SPACE = re.compile(r"[^\S \t\n\r]")
# White space of this length is encoded apart; the encoder's own splitting fails on runs of about a million.
_LONG = 10_000
_LONG_SPACE = re.compile(rf"([^\S\x1C-\x1F]{{{_LONG},}})")


@functools.cache
def _encoding(path: str, added: tuple[tuple[str, int], ...]):
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=dict(added))


def token_encoder(path: str, added: tuple[tuple[str, int], ...] = ()) -> Callable[[list[str]], list[bytes]]:
    """Encodes texts to little-endian unsigned 32-bit ids with the byte-level BPE ranks at `path`.

    The split pattern never joins a word with white space after it, so texts are encoded word by
    word, each with the white space before it, and repeated words come from a bounded cache. The
    cache goes with the encoder, since the worker lives on and later tasks need the memory. Texts with
    rarer kinds of white space are encoded whole, and so are those that hold one of the `added`
    tokens (string, id), which get their own ids. Other strings that look like special tokens are
    ordinary text.
    """
    encoding = _encoding(path, added)

    class Known(dict):
        def __missing__(self, chunk: str) -> bytes:
            if len(self) >= MAX_CACHED_CHUNKS:
                self.clear()
            ids = self[chunk] = array("I", encoding.encode_ordinary(chunk)).tobytes()
            return ids

    known = Known()

    def encoded(text: str) -> bytes:
        if any(token in text for token, _ in added):
            return array("I", encoding.encode(text, allowed_special="all")).tobytes()
        parts = [text] if _OTHER_SPACE.search(text) else _CHUNK.findall(text)
        return b"".join(map(known.__getitem__, parts))

    def encoded_apart(text: str) -> bytes:
        """Long white space is one piece of the split pattern, but for its last character if something follows."""
        parts = _LONG_SPACE.split(text)
        found = [encoded(parts[0])]
        for space, after in zip(parts[1::2], parts[2::2], strict=True):
            piece = space[:-1] if after else space
            found.append(array("I", encoding._encode_single_piece(piece)).tobytes())
            found.append(encoded(space[len(piece) :] + after))
        return b"".join(found)

    return lambda texts: [encoded_apart(text) if len(text) >= _LONG else encoded(text) for text in texts]


def differencing(sizes: list[int], bins: int) -> list[list[int]]:
    """Indices of `sizes` in `bins` parts of near-equal sums.

    The two partial partitions with the widest spread are merged again and again, the largest part
    of one with the smallest of the other. Ties are broken by position.
    """
    heap = []
    for i, size in enumerate(sizes):
        sums = np.zeros(bins, np.int64)
        sums[0] = size
        heap.append((-size, i, sums, [[i]] + [[] for _ in range(bins - 1)]))
    heapq.heapify(heap)
    turn = len(sizes)
    while len(heap) > 1:
        _, _, sums, parts = heapq.heappop(heap)
        _, _, other, others = heapq.heappop(heap)
        sums = sums + other[::-1]
        order = np.argsort(-sums, kind="stable")
        merged = [a + b for a, b in zip(parts, reversed(others), strict=True)]
        sums = sums[order]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), turn, sums, [merged[i] for i in order]))
        turn += 1
    return heap[0][3] if heap else [[] for _ in range(bins)]


def fitting(sizes: list[int], bins: int, capacity: int) -> list[list[int]]:
    """Differencing into `bins` parts, or as many more as it takes to keep each within `capacity`."""
    while True:
        parts = differencing(sizes, bins)
        if all(sum(sizes[i] for i in part) <= capacity for part in parts):
            return parts
        bins += 1


Piece = tuple[int, int, int]


def sequences(documents: Iterator[tuple[int, int]], capacity: int, group: int = GROUP) -> Iterator[list[Piece]]:
    """Sequences of pieces (document, start, length) from documents (number, length).

    Every sequence is full except the last one. Holds the pieces of one group of sequences.
    """
    waiting: deque[Piece] = deque()
    held = 0

    def take(most: int) -> Piece:
        nonlocal held
        document, start, length = waiting.popleft()
        if length > most:
            waiting.appendleft((document, start + most, length - most))
            length = most
        held -= length
        return document, start, length

    def packed(bins: int) -> Iterator[list[Piece]]:
        nonlocal held
        pieces, room = [], bins * (capacity - MARGIN)
        while room > 0:
            pieces.append(take(room))
            room -= pieces[-1][2]
        parts = fitting([p[2] for p in pieces], bins, capacity)
        for part in parts:
            sequence = [pieces[i] for i in part]
            gap = capacity - sum(p[2] for p in sequence)
            while gap and waiting:
                sequence.append(take(gap))
                gap -= sequence[-1][2]
            if gap:
                waiting.extend(sequence)
                held += capacity - gap
            else:
                yield sequence

    for document, length in documents:
        whole = length - length % capacity
        for start in range(0, whole, capacity):
            yield [(document, start, capacity)]
        if length > whole:
            waiting.append((document, whole, length - whole))
            held += length - whole
        if held >= (group + 2) * capacity:
            yield from packed(group)
    while held >= capacity:
        yield from packed(min(group, held // capacity))
    if waiting:
        yield list(waiting)


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    end_id: int = 1,
    added_tokens: dict[str, int] | None = None,
) -> DataFrame:
    """One row per piece of a document in a sequence of at most `capacity` tokens.

    Returns the id column, `start` (tokens of the document before the piece), `length`, `ids` (the
    piece's token ids as little-endian unsigned 32-bit integers), `doc_tokens`, `sequence_id` and
    `offset` in the sequence. Each document ends with `end_id`; a null text is empty and so is that
    token alone. Every token lies in exactly one piece. Repeated rows are packed each for itself,
    null ids stay null, and other columns are not read. Texts are split at `added_tokens`, which
    have the given ids; without them, such strings are ordinary text.

    Each input partition is packed by itself, in one pass and without a shuffle, and leaves at most
    one sequence that is not full. `sequence_id` holds the partition's number. A lost task is
    repeated whole, so the order of the input's rows may differ between attempts.
    """
    id_field = StructField(id_col, docs.schema[id_col].dataType)
    long = lambda name: StructField(name, LongType())
    schema = StructType(
        [id_field, long("start"), long("length"), StructField("ids", BinaryType())]
        + [long("doc_tokens"), long("sequence_id"), long("offset")]
    )
    end = np.array([end_id], "<u4").tobytes()
    added = tuple((added_tokens or {}).items())

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_encoder(tokenizer_path, added)
        open_docs: dict[int, list] = {}
        id_type = None

        def documents() -> Iterator[tuple[int, int]]:
            nonlocal id_type
            number = 0
            for batch in batches:
                id_type = batch.column(0).type
                for at in range(0, batch.num_rows, 256):
                    part = batch.slice(at, 256)
                    texts = [t or "" for t in part.column(1).to_pylist()]
                    for key, ids in zip(part.column(0).to_pylist(), encode(texts), strict=True):
                        ids += end
                        open_docs[number] = [key, ids, len(ids) // 4]
                        yield number, len(ids) // 4
                        number += 1

        def written(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True))
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], schema.names)

        sequence_id, rows, pending = TaskContext.get().partitionId() << 32, [], 0
        for sequence in sequences(documents(), capacity):
            offset = 0
            for number, start, length in sequence:
                document = open_docs[number]
                key, ids, left = document
                total = len(ids) // 4
                rows.append((key, start, length, ids[4 * start : 4 * (start + length)], total, sequence_id, offset))
                document[2] = left - length
                if not document[2]:
                    del open_docs[number]
                offset += length
            pending += offset
            sequence_id += 1
            if pending >= 1_000_000:
                yield written(rows)
                rows, pending = [], 0
        if rows:
            yield written(rows)

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(packed, schema)
