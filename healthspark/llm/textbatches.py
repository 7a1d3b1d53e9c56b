"""Word and shingle hashes of whole texts, computed on Arrow buffers.

The text column of an Arrow batch is one run of UTF-8 bytes with offsets.
The helpers here find words and hash them for many texts at once with numpy,
so no Python string or per-word loop is needed.  A word's hash depends only
on its bytes (A-Z count as a-z), never on where it stands or on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

U64 = np.uint64
#: Texts are hashed in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 1 << 20

_POWER = U64(0x9E3779B97F4A7C15 | 1)
_INVERSE = U64(pow(int(_POWER), -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; faster on large integers than ``numpy.unique``."""
    values = np.sort(values)
    fresh = np.ones(len(values), dtype=bool)
    fresh[1:] = values[1:] != values[:-1]
    return values[fresh]


def _byte_values() -> np.ndarray:
    """One random-looking value per byte; capitals share their small letter's."""
    codes = np.arange(256, dtype=U64)
    codes[65:91] += U64(32)
    return mix(codes + U64(0x632BE59BD9B4E019))


BYTE_VALUES = _byte_values()


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """Table of the bytes that separate words, from inclusive byte ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Words are runs of anything but ASCII white space.
WHITE_SPACE = separators((0x09, 0x0D), (0x20, 0x20))
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
NOT_ALPHANUMERIC = separators((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def text_slices(
    column: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first, last, bytes, offsets)`` for slices of a string column.

    Null texts count as empty.  ``offsets`` has ``last - first + 1`` entries
    into ``bytes``.  A text longer than ``slice_bytes`` is a slice of its own.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    if len(column) == 0:
        return
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, dtype=np.int64)
    offsets = offsets[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        low, high = offsets[first], offsets[last]
        yield first, last, data[low:high], offsets[first : last + 1] - low
        first = last


#: Scripts written without spaces between words: Thai to Burmese, Khmer, Chinese and Japanese.
UNSPACED = ((0x0E00, 0x109F), (0x1780, 0x17FF), (0x2E80, 0x2FFF), (0x3005, 0x3007), (0x3021, 0x312F), (0x31A0, 0x31FF),
            (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF))
#: General, Chinese, Japanese and full-width punctuation.
PUNCTUATION = ((0x2000, 0x206F), (0x3000, 0x3004), (0x3008, 0x3020), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20),
               (0xFF3B, 0xFF40), (0xFF5B, 0xFF65))


def long_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions and code points of the characters of three and four bytes."""
    at = np.flatnonzero(data >= 0xE0)
    point = data[at].astype(np.int64) & 0x0F
    for i in (1, 2):
        point = point << 6 | data[at + i] & 0x3F
    four = data[at] >= 0xF0
    point[four] = (point[four] & 0x7FFF) << 6 | data[at[four] + 3] & 0x3F
    return at, point


def _within(points: np.ndarray, ranges: tuple[tuple[int, int], ...]) -> np.ndarray:
    found = np.zeros(len(points), dtype=bool)
    for low, high in ranges:
        found |= (points >= low) & (points <= high)
    return found


class Words:
    """Words of a slice of texts: hashes, byte positions and each text's range.

    With ``split_unspaced``, each character of a script without spaces is a word, and
    punctuation beyond ASCII separates words too.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separator: np.ndarray, split_unspaced: bool = False):
        size = len(data)
        inside = np.zeros(size + 2, dtype=bool)
        inside[1:-1] = ~separator[data]
        cuts = offsets
        if split_unspaced:
            at, points = long_characters(data)
            marks = at[_within(points, PUNCTUATION)]
            for i in range(3):
                inside[1 + marks + i] = False
            single = _within(points, UNSPACED)
            cuts = np.concatenate((offsets, at[single], at[single] + np.where(points[single] > 0xFFFF, 4, 3)))
        starts = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        # A word never runs from one text into the next.
        borders = cuts[(cuts > 0) & (cuts < size)]
        starts[borders] |= inside[1:-1][borders]
        ends[borders - 1] |= inside[1:-1][borders - 1]
        self.starts = np.flatnonzero(starts)
        self.ends = np.flatnonzero(ends) + 1
        powers, inverses = _powers(size)
        self._inverses = inverses
        self._sums = np.zeros(size + 1, dtype=U64)
        np.cumsum(BYTE_VALUES[data] * powers[:size], out=self._sums[1:])
        self.hashes = self._hash(self.starts, self.ends)
        #: Words of text i are ``first[i]`` up to ``first[i + 1]``.
        self.first = np.searchsorted(self.starts, offsets)

    def _hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverses[starts])

    def beginnings(self, size: int) -> np.ndarray:
        """Hashes of each word's first ``size`` bytes, or of the whole of a shorter word."""
        return self._hash(self.starts, np.minimum(self.starts + size, self.ends))


_power_cache: tuple[np.ndarray, np.ndarray] = (np.empty(0, U64), np.empty(0, U64))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, as many as asked for at least."""
    global _power_cache
    if len(_power_cache[0]) < size:
        length = max(size, SLICE_BYTES)
        grown = []
        for base in (_POWER, _INVERSE):
            factors = np.full(length, base, dtype=U64)
            factors[0] = 1
            grown.append(np.cumprod(factors, dtype=U64))
        if length > SLICE_BYTES:  # one very long text; not worth keeping
            return grown[0], grown[1]
        _power_cache = (grown[0], grown[1])
    return _power_cache


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges, the same for equal bytes wherever they stand; A-Z count as a-z."""
    powers, inverses = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=U64)
    np.cumsum(BYTE_VALUES[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(U64))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words of one text, in order.

    A text with fewer words gives one hash for its whole word sequence, and a
    text without words gives none.
    """
    if len(words) == 0:
        return words
    take = min(size, len(words))
    count = len(words) - take + 1
    out = np.full(count, U64(take), dtype=U64)
    for i in range(take):
        out = out * U64(0xD6E8FEB86659FD93) + words[i : i + count]
    return mix(out)


def extended_schema(df: DataFrame, **columns: str) -> StructType:
    """The schema of ``df`` with more columns, given as ``name="type"``."""
    added = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in columns.items()))
    return StructType([*df.schema.fields, *added.fields])
