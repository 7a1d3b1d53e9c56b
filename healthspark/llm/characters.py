"""Characters of whole texts as number arrays, and their hashed n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from healthspark.llm.textbatches import text_slices


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """Per code point: its small letter's code if it is a letter, else 0."""
    codes = np.zeros(0x110000, dtype=np.uint32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            small = char.lower()
            codes[point] = ord(small) if len(small) == 1 else point
    return codes


def letter_texts(column: pa.Array) -> Iterator[np.ndarray]:
    """Each text as small-letter codes, with every run of other characters as one 0.

    A text with letters begins and ends with a 0; one without letters is empty.
    """
    table = letter_codes()
    for first, last, data, offsets in text_slices(column):
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
        # Continuation bytes start no character.
        begins = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
        for i in range(last - first):
            codes = np.concatenate(([0], table[points[begins[i] : begins[i + 1]]], [0])).astype(np.uint32)
            kept = codes != 0
            kept[1:] |= codes[:-1] != 0
            codes = codes[kept]
            yield np.concatenate((np.zeros(1, np.uint32), codes)) if len(codes) else codes


def ngram_buckets(codes: np.ndarray, sizes: tuple[int, ...], buckets: int) -> np.ndarray:
    """Hash buckets of all character n-grams of a text; ``buckets`` is a power of two."""
    found = []
    shift = np.uint32(32 - (buckets.bit_length() - 1))
    mixed = codes * np.uint32(0x9E3779B1) + np.uint32(0x7F4A7C15)
    grams = np.zeros(len(codes), dtype=np.uint32)
    for size in range(1, max(sizes) + 1):
        if len(codes) < size:
            break
        grams = (grams[: len(codes) - size + 1] ^ (grams[: len(codes) - size + 1] >> np.uint32(15))) * np.uint32(
            0x85EBCA6B
        ) + mixed[size - 1 :]
        if size in sizes:
            found.append((grams * np.uint32(0xC2B2AE35)) >> shift)
    return np.concatenate(found) if found else np.empty(0, np.uint32)
