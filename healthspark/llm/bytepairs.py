"""Byte-level BPE encoding and decoding with the ranks of a public tokenizer.

Each match of the split pattern is encoded on its own.  In a short one, such as a
word, the best pair is looked for after each merge.  The symbols of a long one form a linked
list, and every pair that the vocabulary can merge waits in the bucket of its
rank.  A two-level bitmap over the ranks finds the lowest non-empty bucket in
two find-first-set steps, however long the match is.  Entries whose pair has
changed meanwhile are skipped.  Encoding a match of n bytes so takes about n
steps, where a search for the best pair after each merge would take n squared.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from healthspark.llm.textbatches import extended_schema
from healthspark.sources.tables import read_table

#: The split pattern published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Matches kept with their ids in each Python worker, about 200 bytes apiece.
REMEMBERED_MATCHES = 500_000
#: Longer matches are rarely seen again and are not kept.
REMEMBERED_LENGTH = 64
#: Up to so many bytes, looking for the best pair takes less time than keeping a queue.
SHORT_BYTES = 128


_BITS = [1 << i for i in range(256)]


class BytePairs(dict):
    """Encoder and decoder; as a dict, it maps matches met before to packed ids."""

    def __init__(self, rank_file: bytes) -> None:
        super().__init__()
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.large_binary())
        self._groups = [0] * (len(tokens) // 256 + 1)
        self.split = regex.compile(SPLIT_PATTERN).findall

    def merge(self, match: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        rank_of, bits = self.ranks.get, _BITS
        whole = rank_of(match)
        if whole is not None:
            return [whole]
        size = len(match)
        if size <= SHORT_BYTES:
            return self._merge_short(match)
        after, before = list(range(1, size + 2)), list(range(-1, size))
        # The queue: bit g of `groups` is set if `self._groups[g]` has a bit set for
        # a rank, and `buckets[rank]` then has the positions, leftmost first.
        groups, ranks_in, buckets = 0, self._groups, {}
        waiting = [rank_of(match[i : i + 2]) for i in range(size)]
        waiting[-1] = None
        for i, rank in enumerate(waiting):
            if rank is not None:
                if rank in buckets:
                    buckets[rank].append(i)
                else:
                    buckets[rank] = [i]
                    ranks_in[rank >> 8] |= bits[rank & 255]
                    groups |= bits[rank >> 8]
        while groups:
            group = (groups & -groups).bit_length() - 1
            ranks = ranks_in[group]
            lowest = ranks & -ranks
            rank = (group << 8) + lowest.bit_length() - 1
            bucket = buckets[rank]
            i = heappop(bucket)
            if not bucket:
                del buckets[rank]
                ranks_in[group] = ranks = ranks ^ lowest
                if not ranks:
                    groups ^= bits[group]
            if waiting[i] != rank:
                continue  # stale: one of its two symbols has been merged
            joined = after[i]
            end = after[i] = after[joined]
            waiting[joined] = None
            left = before[i]
            changed = []
            if end < size:
                before[end] = i
                waiting[i] = rank = rank_of(match[i : after[end]])
                if rank is not None:
                    changed.append((rank, i))
            else:
                waiting[i] = None
            if left >= 0:
                waiting[left] = rank = rank_of(match[left:end])
                if rank is not None:
                    changed.append((rank, left))
            for rank, i in changed:
                if rank in buckets:
                    heappush(buckets[rank], i)
                else:
                    buckets[rank] = [i]
                    ranks_in[rank >> 8] |= bits[rank & 255]
                    groups |= bits[rank >> 8]
        ids, i = [], 0
        while i < size:
            ids.append(self.ranks[match[i : after[i]]])
            i = after[i]
        return ids

    def _merge_short(self, match: bytes) -> list[int]:
        rank_of, none = self.ranks.get, len(self.tokens)
        # Symbol i starts at starts[i]; waiting[i] is the rank of it joined with the next one.
        starts = list(range(len(match) + 1))
        waiting = [rank_of(match[i : i + 2], none) for i in range(len(match) - 1)]
        while waiting:
            rank = min(waiting)
            if rank == none:
                break
            i = waiting.index(rank)
            del starts[i + 1], waiting[i]
            if i < len(waiting):
                waiting[i] = rank_of(match[starts[i] : starts[i + 2]], none)
            if i:
                waiting[i - 1] = rank_of(match[starts[i - 1] : starts[i + 1]], none)
        return [self.ranks[match[start:end]] for start, end in pairwise(starts)]

    def __missing__(self, match: str) -> bytes:
        ids = self.merge(match.encode())
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(match) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_MATCHES:
                self.clear()
            self[match] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, self.split(text)))

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        if not packed:
            return b""
        # The tokens taken lie one after another in the data buffer.
        taken = self.tokens.take(pa.array(np.frombuffer(packed, dtype="<u4")))
        return taken.buffers()[2].to_pybytes()


@lru_cache(maxsize=1)
def _coder(rank_file: bytes) -> BytePairs:
    """One coder for each Python worker, kept between tasks."""
    return BytePairs(rank_file)


def _texts(batch: pa.RecordBatch) -> Iterator[str]:
    """Texts one by one; a batch of them as Python strings could fill memory."""
    return (text.as_py() for text in pc.fill_null(batch.column("text"), ""))


def read_ranks(path: str | None = None) -> bytes:
    """Content of a rank file; by default the 50k byte-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def encode_documents(documents: DataFrame, rank_file: bytes) -> DataFrame:
    """Add ``token_ids``, the BPE ids of the whole ``text``, to every row.

    A null or empty text gives an empty list.  Special tokens are ordinary text.
    Every other column is kept; one that is named ``token_ids`` is replaced.
    """
    documents = documents.drop("token_ids")
    schema = extended_schema(documents, token_ids="array<int>")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(rank_file)
        for batch in batches:
            packed = [coder.encode(text) for text in _texts(batch)]
            offsets = np.cumsum([0] + [len(ids) // 4 for ids in packed], dtype=np.int32)
            ids = pa.array(np.frombuffer(b"".join(packed), dtype="<i4"))
            columns = [*batch.columns, pa.ListArray.from_arrays(pa.array(offsets), ids)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return documents.mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for, to every row.

    Null lists give null.  Every other column is kept; one that is named
    ``decoded`` is replaced.
    """
    encoded = encoded.drop("decoded")
    schema = extended_schema(encoded, decoded="binary")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(rank_file)
        for batch in batches:
            texts = [
                ids.as_py() if ids.values is None else coder.decode(ids.values.to_numpy().astype("<u4").tobytes())
                for ids in batch.column("token_ids")
            ]
            columns = [*batch.columns, pa.array(texts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return encoded.mapInArrow(decode, schema)


def token_digests(documents: DataFrame, rank_file: bytes) -> DataFrame:
    """Count and digests of every row's ids, and the digest of the text decoded from them.

    The ids are hashed as little-endian unsigned 32-bit integers.  Encoding and
    decoding share one pass, so that the ids never leave the Python worker.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(rank_file)
        for batch in batches:
            counts, ids, texts = [], [], []
            for text in _texts(batch):
                packed = coder.encode(text)
                counts.append(len(packed) // 4)
                ids.append(hashlib.sha256(packed).hexdigest())
                texts.append(hashlib.sha256(coder.decode(packed)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every text of ``documents``, decode the ids, and return the digests of both."""
    return token_digests(read_table(spark, sf_dir, "documents"), read_ranks())
