"""Rearrange texts for fill-in-the-middle training.

A text is cut at two places into prefix, middle and suffix, which are put into another
order between three markers.  The places are counted in characters, the texts are
UTF-8 bytes, so characters must be counted to find the places.

Texts repeat each other a lot.  A rolling hash therefore ends a chunk wherever the last
few bytes have a certain hash, so that equal passages give equal chunks at any offset.
What is needed of a chunk, its number of characters, is remembered under the chunk's
own bytes.  Adding up these numbers leads to the chunk that holds a cut, and only
that chunk is searched for the character.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from healthspark.llm.textbatches import SLICE_BYTES, U64, mix, text_slices
from healthspark.sources.tables import read_table

#: Bytes that decide whether a chunk ends, and the mean length of chunks, a power of two.
WINDOW_BYTES = 16
MEAN_CHUNK_BYTES = 512
#: Bytes of chunks remembered by a Python worker.
REMEMBERED_BYTES = 32 << 20


@dataclass(frozen=True)
class Arrangement:
    """Markers and shares of the forms; the seed makes every document's choice repeatable.

    A marker's first character must not occur again in any marker.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    #: Of 100 documents, so many are rearranged, and of 100 of those so many suffix first.
    rearranged: int = 90
    suffix_first: int = 20
    seed: int = 1


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Positions after which the last ``WINDOW_BYTES`` bytes hash to a chunk's end."""
    if len(data) < WINDOW_BYTES:
        return np.empty(0, np.int64)
    # The hash rolls by doubling: each step joins two windows half as long.
    rolled = mix(data.astype(U64) + U64(1))
    width = 1
    while width < WINDOW_BYTES:
        rolled = rolled[:-width] * U64(0x9E3779B97F4A7C15 | 1) + rolled[width:]
        width *= 2
    return np.flatnonzero(rolled >> U64(65 - MEAN_CHUNK_BYTES.bit_length()) == 0) + WINDOW_BYTES


class CharacterCounts(dict):
    """Characters that begin in a chunk, remembered by the chunk's content."""

    def __init__(self):
        super().__init__()
        self.held = 0

    def __missing__(self, chunk: bytes) -> int:
        if self.held > REMEMBERED_BYTES:
            self.clear()
            self.held = 0
        self.held += len(chunk)
        self[chunk] = count = int(np.count_nonzero(begins_character(np.frombuffer(chunk, dtype=np.uint8))))
        return count


def begins_character(data: np.ndarray) -> np.ndarray:
    """Whether each UTF-8 byte begins a character: all but 0x80 to 0xBF do."""
    return (data & 0xC0) != 0x80


def character_start(text: bytes, bounds: list[int], before: list[int], character: int) -> int:
    """Byte position of a character; ``before`` holds the characters ahead of each bound."""
    if character >= before[-1]:
        return len(text)
    chunk = bisect_right(before, character) - 1
    inside = np.frombuffer(text, dtype=np.uint8)[bounds[chunk] : bounds[chunk + 1]]
    return bounds[chunk] + int(np.flatnonzero(begins_character(inside))[character - before[chunk]])


def draws(doc_id: int | None, seed: int) -> tuple[int, int, int, int]:
    """Four even 32-bit numbers for a document, the same in every run."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[i : i + 4], "big") for i in (0, 4, 8, 12))


def rearrange(text: bytes, bounds: list[int], counts: CharacterCounts, doc_id: int | None, how: Arrangement):
    """``(characters, form, prefix characters, middle characters, output)`` of a text."""
    before = [0, *accumulate(counts[text[a:b]] for a, b in zip(bounds, bounds[1:]))]
    size = before[-1]
    first, second, form, order = draws(doc_id, how.seed)
    marks = [mark.encode() for mark in (how.prefix, how.suffix, how.middle)]
    if not text or form % 100 >= how.rearranged or any(mark in text for mark in marks):
        return size, "plain", None, None, text
    low, high = sorted((first % (size + 1), second % (size + 1)))
    a, b = (character_start(text, bounds, before, at) for at in (low, high))
    start, middle, end = text[:a], text[a:b], text[b:]
    if order % 100 < how.suffix_first:
        return size, "spm", low, high - low, b"".join((marks[1], end, marks[0], start, marks[2], middle))
    return size, "psm", low, high - low, b"".join((marks[0], start, marks[1], end, marks[2], middle))


def restore(output: bytes, form: str, how: Arrangement = Arrangement()) -> bytes:
    """The text that was rearranged into ``output``."""
    if form == "plain":
        return output
    prefix, suffix, middle = (mark.encode() for mark in (how.prefix, how.suffix, how.middle))
    first, second = (prefix, suffix) if form == "psm" else (suffix, prefix)
    a, rest = output.removeprefix(first).split(second, 1)
    b, inner = rest.split(middle, 1)
    return a + inner + b if form == "psm" else b + inner + a


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int | None, bytes, list[int]]]:
    """Each row's id and text, with the bounds of the text's chunks."""
    ids = batch.column("doc_id")
    for first, last, data, offsets in text_slices(batch.column("text")):
        ends = chunk_ends(data)
        for i in range(last - first):
            low, high = int(offsets[i]), int(offsets[i + 1])
            # Windows that begin in the text before say nothing about this one.
            own = ends[np.searchsorted(ends, low + WINDOW_BYTES) : np.searchsorted(ends, high)]
            yield ids[first + i].as_py(), data[low:high].tobytes(), [0, *(own - low).tolist(), high - low]


def fill_in_middle(documents: DataFrame, how: Arrangement = Arrangement()) -> DataFrame:
    """Rearrange every whole text for fill-in-the-middle training.

    Returns ``doc_id, n, form, prefix_chars, middle_chars, output`` for every row.
    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain``, and ``n`` counts the text's characters.  Form and cuts are drawn from a hash of
    seed and ``doc_id``, so that they never change between runs.  Other columns are ignored.

    * A null or empty text gives an empty ``plain`` output.
    * A text that contains a marker stays ``plain``, as it could not be restored.
    * Rows without a ``doc_id`` share their draws, and so do rows that repeat one.
    """

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = CharacterCounts()
        fields = [*FORM_FIELDS, pa.field("output", pa.string())]
        for batch in batches:
            rows, held = [], 0
            for doc_id, text, bounds in _texts(batch):
                rows.append((doc_id, *rearrange(text, bounds, counts, doc_id, how)))
                held += len(text)
                if held > SLICE_BYTES:
                    yield _batch(rows, fields)
                    rows, held = [], 0
            yield _batch(rows, fields)

    return _ids_and_texts(documents).mapInArrow(arrange, f"{FORM_SCHEMA}, output string")


FORM_SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long"
FORM_FIELDS = [
    pa.field("doc_id", pa.int64()), pa.field("n", pa.int64()), pa.field("form", pa.string()),
    pa.field("prefix_chars", pa.int64()), pa.field("middle_chars", pa.int64()),
]


def _batch(rows: list[tuple], fields: list[pa.Field]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=pa.schema(fields))


def _ids_and_texts(documents: DataFrame) -> DataFrame:
    return documents.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")


def arrangement_digests(documents: DataFrame, how: Arrangement = Arrangement()) -> DataFrame:
    """As :func:`fill_in_middle`, with digests of the output and of the text restored from it.

    Arranging and restoring share one pass, so that no text leaves the Python worker.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = CharacterCounts()
        for batch in batches:
            rows = []
            for doc_id, text, bounds in _texts(batch):
                *row, output = rearrange(text, bounds, counts, doc_id, how)
                digests = (hashlib.sha256(x).hexdigest() for x in (output, restore(output, row[1], how)))
                rows.append((doc_id, *row, *digests))
            yield _batch(rows, [*FORM_FIELDS, pa.field("output_sha256", pa.string()), pa.field("restored_sha256", pa.string())])

    return _ids_and_texts(documents).mapInArrow(digest, f"{FORM_SCHEMA}, output_sha256 string, restored_sha256 string")


def document_arrangements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Form, cuts and digests of every text of ``documents``, rearranged and restored."""
    return arrangement_digests(read_table(spark, sf_dir, "documents"))
