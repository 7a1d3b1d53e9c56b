"""Compress vectors to one byte per part, with codebooks fitted to all of them.

Components become integers, and each vector is cut into equal parts.  Each part
position has a codebook of up to 256 entries, fitted in a few rounds: every part goes
to its nearest entry, and every entry moves to the mean of its parts.  As all sums are
whole numbers, the result is exact and does not depend on how the table is cut up.

Every batch of vectors builds one ball tree per part position (see :mod:`balltree`)
and stores it.  The rounds then read trees instead of vectors, and a round returns only
sums and counts per entry.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthspark.llm.balltree import BallTree
from healthspark.session import cut_lineage
from healthspark.sources.tables import read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: A component of 1.0 becomes this integer.
SCALE = 1024
#: Larger integers count as this, so that sums and squares fit into 64 bits.
LARGEST = 1 << 26


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` of the rows whose vector is complete and finite."""
    vector = F.col("embedding").cast("array<double>")
    label = F.col("label") if "label" in embeddings.columns else F.lit(None).cast("int")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), label.alias("label"), vector.alias("vector"))
    return rows.where(finite & (F.size("vector") > 0))


def _grow_trees(vectors: DataFrame, cuts: list[int]) -> DataFrame:
    """One row per batch of vectors: their ids and labels, and a tree for each part."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            matrix = whole_numbers(batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1))
            trees = pickle.dumps([BallTree(part) for part in np.split(matrix, cuts, axis=1)])
            whole = pa.array([0, batch.num_rows], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(pa.ListArray.from_arrays(whole, batch.column(c)) for c in ("vec_id", "label")), pa.array([trees], pa.binary())],
                names=["vec_id", "label", "trees"],
            )

    kind = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInArrow(grow, f"vec_id array<long>, label array<{kind}>, trees binary")


def _next_entries(trees: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Move every entry to the mean of its parts, rounded down; entries without parts stay."""
    width = max(book.shape[1] for book in codebooks)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros(len(book), dtype=np.int64) for book in codebooks]
        sums = [np.zeros(book.shape, dtype=np.int64) for book in codebooks]
        for batch in batches:
            for stored in batch.column("trees"):
                for part, tree in enumerate(pickle.loads(stored.as_py())):
                    count, total = tree.totals(codebooks[part])
                    counts[part] += count
                    sums[part] += total
        rows = [
            {"part": part, "entry": entry, "count": int(counts[part][entry])}
            | {f"s{i}": int(x) for i, x in enumerate(sums[part][entry])}
            for part in range(len(codebooks))
            for entry in np.flatnonzero(counts[part]).tolist()
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)

    columns = ["count", *(f"s{i}" for i in range(width))]
    schema = pa.schema([("part", pa.int32()), ("entry", pa.int32()), *((c, pa.int64()) for c in columns)])
    totals = trees.select("trees").mapInArrow(add_up, "part int, entry int, " + ", ".join(f"{c} long" for c in columns))
    moved = [book.copy() for book in codebooks]
    # At most one row for each entry, however many vectors there are.
    for row in totals.groupBy("part", "entry").agg(*(F.sum(c).alias(c) for c in columns)).collect():
        for i in range(moved[row.part].shape[1]):
            moved[row.part][row.entry, i] = row[f"s{i}"] // row["count"]
    return moved


def compress_vectors(embeddings: DataFrame, parts: int = PARTS, rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors, and the codebook of each part.

    ``embeddings`` has ``vec_id, embedding`` and may have ``label``, which is passed on;
    other columns are ignored.  Returns ``vec_id, label, code, error``: ``code`` holds one
    byte per part, the number of its nearest entry, and ``error`` is the squared distance
    to these entries, in whole numbers of 1/``SCALE``.

    * Codebooks start as the parts of the ``ENTRIES`` vectors with the smallest
      ``vec_id``, or of all if there are fewer.  Rows without a ``vec_id`` get codes, but
      start no entry.
    * Equally near entries go to the first one.
    * A null or empty vector, and one with a null or non-finite component, is left out.  So is one
      whose length differs from that of the smallest ``vec_id``.
    * A repeated row counts as often as it occurs.
    * An empty table gives no codes and no codebooks.
    """
    vectors = usable_vectors(embeddings)
    first = vectors.where("vec_id is not null").orderBy("vec_id", "vector").limit(ENTRIES).collect()
    if not first:
        kind = vectors.schema["label"].dataType.simpleString()
        return embeddings.sparkSession.createDataFrame([], f"vec_id long, label {kind}, code binary, error long"), []
    length = len(first[0].vector)
    start = whole_numbers(np.array([row.vector for row in first if len(row.vector) == length]))
    cuts = np.cumsum([len(x) for x in np.array_split(np.arange(length), min(parts, length))])[:-1].tolist()
    codebooks = np.split(start, cuts, axis=1)
    trees = cut_lineage(_grow_trees(vectors.where(F.size("vector") == length), cuts))
    for _ in range(rounds):
        codebooks = _next_entries(trees, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = [tree.codes(book) for tree, book in zip(pickle.loads(batch.column("trees")[row].as_py()), codebooks)]
                codes = np.stack([codes for codes, _ in found], axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("vec_id")[row].values,
                        batch.column("label")[row].values,
                        pa.array([code.tobytes() for code in codes], pa.binary()),
                        pa.array(sum(errors for _, errors in found), pa.int64()),
                    ],
                    names=["vec_id", "label", "code", "error"],
                )

    kind = vectors.schema["label"].dataType.simpleString()
    return trees.mapInArrow(encode, f"vec_id long, label {kind}, code binary, error long"), codebooks


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Code and error of every usable row of ``embeddings``, with the error of all rows of its label."""
    codes, codebooks = compress_vectors(read_table(spark, sf_dir, "embeddings"))
    codes = cut_lineage(codes)
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    numbers = ",".join(str(x) for book in codebooks for x in book.ravel().tolist())
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )
