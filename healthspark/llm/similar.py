"""Exact similarity join of documents on word shingles, by parity sketches.

A document's shingle set is hashed by XOR into a bit string: each shingle flips
one bit, so two sets whose strings differ in ``h`` bits differ in at least
``h`` shingles.  Sets with a Jaccard similarity of at least 0.8 differ in at
most a ninth of their joint size, ``d``.  Two uses follow:

* Candidates: shingles fall into blocks by hash, and each block is XORed into
  one key.  At most ``d`` blocks can differ, so a similar pair shares one of the
  first ``d + 1`` keys in any order that both follow.  Fuller blocks come first,
  because they are the rarest.  Blocks are laid out per size band.
* Pruning: a candidate pair whose bit strings differ in more than ``d`` bits is
  dropped before any text is read.

What is left is verified on the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from healthspark.llm.components import connected_components
from healthspark.llm.textbatches import U64, WHITE_SPACE, Words, distinct, mix, shingle_hashes, text_slices
from healthspark.session import cut_lineage
from healthspark.sources.tables import read_table

SHINGLE_WORDS = 5
#: Width of the bit strings; wider ones prune more pairs of long documents.
PARITY_WORDS = 8
#: Bits of the bitmap that tells which texts a comparison needs: 4 MB, however many documents.
BITMAP_BITS = 1 << 25

SKETCH_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, parity array<long>, keys array<long>"


def largest_difference(size: int, other: int) -> int:
    """Most shingles in which two sets of these sizes can differ at similarity 0.8."""
    return (size + other) // 9


def block_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of which every set with similarity 0.8 or more, but other words, shares one."""
    size = len(shingles)
    if size == 0:
        return np.empty(0, U64)
    keys = []
    band = size.bit_length() - 1
    # Bands double in size; a set just below the next band has partners there.
    for band in (band, band + 1):
        low = 1 << band
        if size < 0.8 * low:
            continue
        allowed = largest_difference(size, min(size * 5 // 4, 2 * low - 1))
        if allowed == 0:
            continue
        blocks = low * 3 // 5 + 3
        # Shingles are sorted, so that high bits deal them out in runs.
        block = ((shingles >> U64(32)) * U64(blocks)) >> U64(32)
        starts = np.flatnonzero(np.diff(block, prepend=U64(blocks)))
        content = np.bitwise_xor.reduceat(mix(shingles), starts)
        place = block[starts] * U64(64) + U64(band)
        filled = np.minimum(np.diff(starts, append=size), 255).astype(U64)
        key = ((U64(255) - filled) << U64(56)) | (mix(content ^ mix(place)) >> U64(8))
        if len(key) > allowed:
            key = np.partition(key, allowed)[: allowed + 1]
        else:
            # Too few blocks for the guarantee: such sets also meet each other here.
            key = np.append(key, mix(np.array([band], dtype=U64)))
        keys.append(key)
    return np.concatenate(keys) if keys else np.empty(0, U64)


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """``PARITY_WORDS`` 64-bit words in which each shingle flips one bit."""
    flips = np.bincount((shingles % U64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS)
    return np.packbits((flips & 1).astype(bool)).view(np.int64)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text of a column."""
    for first, last, data, offsets in text_slices(column):
        words = Words(data, offsets, WHITE_SPACE)
        for i in range(last - first):
            own = words.hashes[words.first[i] : words.first[i + 1]]
            yield distinct(shingle_hashes(own, SHINGLE_WORDS))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: set[tuple[int, int]] = set()
    for batch in batches:
        rows: dict[str, list] = {name: [] for name in ("n", "a", "b", "parity", "keys")}
        for shingles, has_id in zip(shingle_sets(batch.column("text")), batch.column("doc_id").is_valid().to_pylist()):
            mixed = mix(shingles)
            a = int(np.bitwise_xor.reduce(mixed).astype(np.int64)) if len(mixed) else 0
            b = int(np.add.reduce(shingles, dtype=U64).astype(np.int64)) if len(mixed) else 0
            rows["n"].append(len(shingles))
            rows["a"].append(a)
            rows["b"].append(b)
            # A copy of an earlier text of this task needs no keys of its own.  Rows without
            # a doc_id link with nothing, so their texts don't count as seen.
            fresh = has_id and (a, b) not in seen
            if fresh:
                seen.add((a, b))
            rows["parity"].append(parity_bits(shingles) if fresh else None)
            rows["keys"].append(block_keys(shingles).view(np.int64) if fresh else None)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(rows["n"], pa.int64()),
                pa.array(rows["a"], pa.int64()),
                pa.array(rows["b"], pa.int64()),
                pa.array(rows["parity"], pa.list_(pa.int64())),
                pa.array(rows["keys"], pa.list_(pa.int64())),
            ],
            names=["doc_id", "n_shingles", "set_a", "set_b", "parity", "keys"],
        )


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose whole texts have a similarity of 0.8 or more."""
    for batch in batches:
        similar = []
        for a, b in zip(shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b"))):
            shared = len(a) + len(b) - len(distinct(np.concatenate((a, b))))
            similar.append(100 * shared >= 80 * (len(a) + len(b) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))


def _may_be_similar() -> Column:
    """Whether the sizes and bit strings of sides a and b allow a similarity of 0.8."""
    differing = sum(F.bit_count(F.col("parity_a")[i].bitwiseXOR(F.col("parity_b")[i])) for i in range(PARITY_WORDS))
    return (
        (F.least("n_a", "n_b") * 5 >= F.greatest("n_a", "n_b") * 4)
        & (differing * 9 <= F.col("n_a") + F.col("n_b"))
    )


def _side(sketches: DataFrame, name: str) -> DataFrame:
    return sketches.select(
        F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("parity").alias(f"parity_{name}")
    )


def texts_of(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """All rows whose ``doc_id`` is in ``wanted``, and the few others that share a bit with one.

    Texts are large, so those that no comparison needs are dropped where they are read.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(BITMAP_BITS)) + 1
    bitmaps = (
        wanted.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    )
    placed = texts.withColumns({"bucket": F.bitmap_bucket_number(place), "bit": F.bitmap_bit_position(place)})
    is_set = F.expr("cast(conv(hex(substring(bits, cast(bit div 8 as int) + 1, 1)), 16, 10) as int) & shiftleft(1, cast(bit % 8 as int)) != 0")
    return placed.join(F.broadcast(bitmaps), "bucket").where(is_set).select(texts.columns)


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs ``a, b`` whose whole texts are similar."""
    pairs = cut_lineage(pairs.select("a", "b").distinct())
    texts = texts_of(texts, pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")))
    return cut_lineage(
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .mapInArrow(_verify, "a long, b long")
    )


def shared_keys(keys: DataFrame) -> DataFrame:
    """Those rows ``key, doc_id`` whose key several documents have, with one key for equal groups.

    Near copies share dozens of keys.  Each key is replaced by a hash of the documents that
    have it, so that such keys become one.  Different groups with the same hash would only be
    compared with each other too.
    """
    ends = Window.partitionBy("key")
    return (
        keys.withColumn("low", F.min("doc_id").over(ends))
        .withColumn("high", F.max("doc_id").over(ends))
        .withColumn("all", F.sum(F.shiftrightunsigned(F.xxhash64("doc_id"), 32)).over(ends))
        .where("low < high")
        .select(F.hash("low", "high", "all").alias("key"), "doc_id")
    )


def left_to_compare(placed: DataFrame) -> DataFrame:
    """Rows ``key, doc, component`` under whose key different components remain to be compared.

    The smallest document of a key has been compared with all others there, so its row
    goes, and with it every key that only two documents share.
    """
    ends = Window.partitionBy("key")
    return (
        placed.withColumn("first", F.min("doc").over(ends))
        .where("first < doc")
        .withColumn("low", F.min("component").over(ends))
        .withColumn("high", F.max("component").over(ends))
        .where("low < high")
        .select("key", "doc", "component")
    )


def pairs_apart(apart: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of different components that share a key and may be similar, each once.

    ``apart`` has the columns ``key, doc, component``.  Near copies share most of their
    keys, so a pair counts only where it meets under its smallest one.  Rows carry the
    smaller keys of their document to tell.
    """
    own = apart.groupBy("doc").agg(F.collect_set("key").alias("keys"))
    placed = apart.join(own, "doc").withColumn("keys", F.filter("keys", lambda other: other < F.col("key")))
    left = placed.withColumnsRenamed({"doc": "a", "component": "in_a", "keys": "keys_a"}).join(_side(sets, "a"), "a")
    right = placed.withColumnsRenamed({"doc": "b", "component": "in_b", "keys": "keys_b"}).join(_side(sets, "b"), "b")
    once = ~F.arrays_overlap("keys_a", "keys_b")
    different = (F.col("a") < F.col("b")) & (F.col("in_a") != F.col("in_b"))
    return left.join(right, "key").where(different & _may_be_similar() & once).select("a", "b")


def similar_documents(documents: DataFrame) -> DataFrame:
    """Group documents that are linked by similar five-word shingle sets.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  Two
    documents link if 100 times their shared shingles are at least 80 times all
    of theirs.  Returns ``doc_id, n_shingles, component_id`` for every row of
    ``documents``; ``component_id`` is the smallest ``doc_id`` reachable by
    links.  Other columns are ignored.

    * A text of fewer than five words has one shingle, its whole word sequence.
    * A null, empty or blank text has no shingle and links with nothing.
    * Rows that share a ``doc_id`` are one document that has the links of all
      of its texts.  Rows without a ``doc_id`` get a null ``component_id``.

    A candidate key that many documents share costs a pair for each of them,
    with the smallest, and no more.  Only documents that are still in different
    components after that are compared among themselves.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = cut_lineage(texts.mapInArrow(_sketch, SKETCH_SCHEMA))
    known = sketches.where("doc_id is not null and n_shingles > 0")
    # Copies are counted before they are shuffled, and joined, so that a group of very
    # many never has to fit into one task.
    same = ["n_shingles", "set_a", "set_b"]
    firsts = known.groupBy(same).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    firsts = cut_lineage(firsts.where("first < last"))  # apart from the join, which can then split a group
    moved = cut_lineage(
        known.select("doc_id", *same).join(firsts, same).where("doc_id != first")
        .select("doc_id", "first").distinct()
    )
    ends = Window.partitionBy("key")
    shared = shared_keys(known.select("doc_id", F.explode("keys").alias("key")))
    shared = cut_lineage(
        shared.join(moved, "doc_id", "left").select("key", F.coalesce("first", "doc_id").alias("doc")).distinct()
    )
    sets = (
        known.where("parity is not null").join(moved, "doc_id", "left")
        .select(F.coalesce("first", "doc_id").alias("doc_id"), "n_shingles", "parity").distinct()
    )

    stars = shared.withColumn("a", F.min("doc").over(ends)).where("a < doc").select("a", F.col("doc").alias("b"))
    stars = stars.distinct().join(_side(sets, "a"), "a").join(_side(sets, "b"), "b").where(_may_be_similar())
    links = _links(stars, texts)
    joined = moved.select(F.col("doc_id").alias("a"), F.col("first").alias("b")).union(links)
    groups = connected_components(joined)

    placed = shared.join(groups, F.col("doc") == F.col("node"), "left").select(
        "key", "doc", F.coalesce("component", "doc").alias("component")
    )
    rest = pairs_apart(left_to_compare(placed), sets)
    more = _links(rest, texts)
    if not more.isEmpty():
        groups = connected_components(joined.union(more))

    return sketches.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every row of ``documents``."""
    return similar_documents(read_table(spark, sf_dir, "documents"))
