"""Drop lines that many documents share, such as menus, notices and signatures.

Every line becomes a small row: the hash of its key, its document and its position.
The rows are dealt out in ranges of (hash, document, position) and sorted that way, so
that a line found in very many documents spreads over many tasks.  Each task then reads
its rows in order and counts a document at its first row of a hash; it remembers no more
than the rows of the first few documents.  Only the hashes at the ends of a range may go on in
the next one, and those are counted together afterwards.

The result is a compressed bitmap per document that loses lines.  Texts are read
again only to apply it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthspark.llm.textbatches import WHITE_SPACE, range_hashes, text_slices
from healthspark.session import cut_lineage
from healthspark.sources.tables import read_table

#: A line is dropped everywhere once so many documents have it.
LEAST_DOCUMENTS = 10
#: Shorter lines always stay; lengths are in characters, without outer white space.
LEAST_CHARACTERS = 1

#: What tells documents apart: the id, and a hash of the text where ids are missing or repeated.
DOCUMENT = ["doc", "copy"]
ORDER = ["key", *DOCUMENT, "line"]


def with_document_keys(documents: DataFrame) -> DataFrame:
    """``doc, copy, doc_id, text``: rows share ``doc`` and ``copy`` only if id and text are equal."""
    doc_id, text = F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(
        F.coalesce(doc_id, F.lit(0)).alias("doc"),
        F.xxhash64(doc_id.isNull(), text).alias("copy"),
        doc_id.alias("doc_id"),
        text.alias("text"),
    )


def line_keys(data: np.ndarray, offsets: np.ndarray, least_characters: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each line that may be dropped: its text's number, its place in the text and its hash."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate((offsets[:-1], breaks + 1)))
    ends = np.sort(np.concatenate((breaks, offsets[1:])))
    counts = np.diff(np.searchsorted(breaks, offsets)) + 1
    text = np.repeat(np.arange(len(counts)), counts)
    line = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    solid = np.flatnonzero(~WHITE_SPACE[data])
    first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    kept = last > first
    starts, ends = solid[first[kept]], solid[last[kept] - 1] + 1
    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    long_enough = characters[ends] - characters[starts] >= least_characters
    hashes = range_hashes(data, starts[long_enough], ends[long_enough])
    return text[kept][long_enough], line[kept][long_enough], hashes.view(np.int64)


def line_rows(documents: DataFrame, least_characters: int) -> DataFrame:
    """One row ``key, doc, copy, line`` per line of at least so many characters."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text_slices(batch.column("text")):
                text, line, key = line_keys(data, offsets, least_characters)
                rows = pa.array(text + first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), batch.column("doc").take(rows), batch.column("copy").take(rows), pa.array(line.astype(np.int32))],
                    names=ORDER,
                )

    return documents.select(*DOCUMENT, "text").mapInArrow(read, "key long, doc long, copy long, line int")


def _marked(rows: np.ndarray, open_key: bool) -> pa.RecordBatch:
    """Rows to drop or, with ``open_key``, rows whose key other tasks may have too."""
    key, doc, copy, line = rows
    return pa.RecordBatch.from_arrays(
        [pa.array(doc), pa.array(copy), pa.array(line.astype(np.int32)), pa.array(key, mask=np.full(len(key), not open_key))],
        names=[*DOCUMENT, "line", "open"],
    )


def mark_common_lines(sorted_rows: DataFrame, least_documents: int) -> DataFrame:
    """Read sorted line rows in order and return those whose key is in enough documents.

    Returns ``doc, copy, line, open``.  ``open`` is null where the task could decide.
    A range's first and last key may have rows in other tasks: if they are short of
    documents here, their rows come back with ``open`` set to the key, and if not, one
    row without a line says so to the other tasks.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((4, 0), dtype=np.int64)  # rows of the last key, while it is short of documents
        edge = common = None  # the range's first key; the last key found in enough documents
        told = set()
        for batch in batches:
            if batch.num_rows == 0:
                continue
            fresh = np.stack([column.to_numpy(zero_copy_only=False).astype(np.int64) for column in batch.columns])
            rows = np.concatenate((held, fresh), axis=1)
            key = rows[0]
            edge = key[0] if edge is None else edge
            starts = np.flatnonzero(np.diff(key, prepend=~key[0]))
            first_of_document = np.ones(len(key), dtype=bool)
            first_of_document[1:] = (rows[:3, 1:] != rows[:3, :-1]).any(axis=0)
            enough = np.add.reduceat(first_of_document.astype(np.int64), starts) >= least_documents
            enough[0] |= key[0] == common
            sizes = np.diff(starts, append=len(key))
            dropped = np.repeat(enough, sizes)
            yield _marked(rows[:, dropped], open_key=False)
            if enough[0] and key[0] == edge:
                told.add(int(edge))
            if not enough[0] and key[0] == edge and len(starts) > 1:
                yield _marked(rows[:, : sizes[0]], open_key=True)
            common = key[-1] if enough[-1] else None
            held = rows[:, :0] if enough[-1] else rows[:, starts[-1] :]
        yield _marked(held, open_key=True)
        if common is not None:
            told.add(int(common))
        nothing = pa.nulls(len(told), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [nothing, nothing, nothing.cast(pa.int32()), pa.array(sorted(told), pa.int64())], names=[*DOCUMENT, "line", "open"]
        )

    return sorted_rows.select(ORDER).mapInArrow(read, "doc long, copy long, line int, open long")


def pack_bitmap(dropped: np.ndarray) -> bytes:
    """Compressed bits, 1 for a line that stays; lines after the last bit stay too."""
    keep = np.ones((int(dropped.max()) // 8 + 1) * 8, dtype=bool)
    keep[dropped] = False
    return zlib.compress(np.packbits(keep).tobytes())


def unpack_bitmap(packed: bytes, lines: int) -> np.ndarray:
    """Whether each of a text's lines stays."""
    keep = np.ones(lines, dtype=bool)
    bits = np.unpackbits(np.frombuffer(zlib.decompress(packed), dtype=np.uint8))[:lines]
    keep[: len(bits)] = bits
    return keep


def keep_bitmaps(keyed: DataFrame, least_documents: int = LEAST_DOCUMENTS, least_characters: int = LEAST_CHARACTERS) -> DataFrame:
    """``doc, copy, keep`` for each document that loses lines; see :func:`pack_bitmap`.

    ``keyed`` comes from :func:`with_document_keys`.
    """
    rows = line_rows(keyed, least_characters).repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    marked = cut_lineage(mark_common_lines(rows, least_documents))
    undecided = marked.where("open is not null")
    common = undecided.groupBy("open").agg(
        F.count_distinct(*DOCUMENT).alias("documents"), F.max(F.col("line").isNull()).alias("told")
    )
    common = common.where(F.col("told") | (F.col("documents") >= least_documents)).select("open")
    late = undecided.where("line is not null").join(common, "open", "left_semi")
    dropped = marked.where("open is null").union(late.select(marked.columns))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [pack_bitmap(lines.values.to_numpy()) for lines in batch.column("lines")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(packed, pa.binary())], names=[*DOCUMENT, "keep"])

    return dropped.groupBy(DOCUMENT).agg(F.collect_list("line").alias("lines")).mapInArrow(
        pack, "doc long, copy long, keep binary"
    )


def drop_common_lines(
    documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, least_characters: int = LEAST_CHARACTERS
) -> DataFrame:
    r"""Remove every line that at least ``least_documents`` documents have.

    Texts are split at ``\n``.  Lines are compared without outer ASCII white space and
    with A-Z lower-cased; those of fewer than ``least_characters`` characters stay.
    Returns ``doc_id, text, n_lines, n_dropped`` for every row, with the remaining lines
    joined by ``\n``; ``n_lines`` counts the lines before.  Other columns are ignored.

    * A null or empty text is one empty line, and ``text`` comes back empty.
    * Rows that are equal in ``doc_id`` and ``text`` count as one document.  Rows that
      share only the ``doc_id``, or have none, are documents of their own.
    * A line repeated within one document counts once.
    * Keys are compared by 64-bit hashes.
    """
    keyed = with_document_keys(documents)
    bitmaps = keep_bitmaps(keyed, least_documents, least_characters)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first, last, *_ in text_slices(whole.column("text")):
                batch = whole.slice(first, last - first)
                lines = pc.add(pc.count_substring(batch.column("text"), "\n"), 1).cast(pa.int64())
                texts, dropped = [], []
                for text, packed, count in zip(batch.column("text").to_pylist(), batch.column("keep"), lines.to_pylist()):
                    keep = unpack_bitmap(packed.as_py(), count) if packed.is_valid else np.ones(count, dtype=bool)
                    dropped.append(count - int(keep.sum()))
                    texts.append("\n".join(compress(text.split("\n"), keep)) if dropped[-1] else text)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(texts, pa.string()), lines, pa.array(dropped, pa.int64())],
                    names=["doc_id", "text", "n_lines", "n_dropped"],
                )

    return keyed.join(bitmaps, DOCUMENT, "left").select("doc_id", "text", "keep").mapInArrow(
        apply, "doc_id long, text string, n_lines long, n_dropped long"
    )


def documents_without_common_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line counts of every row of ``documents`` and the digest of the text that stays."""
    cleaned = drop_common_lines(read_table(spark, sf_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
