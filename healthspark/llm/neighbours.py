"""Approximate search for the largest inner products with an inverted multi-index.

Each vector is cut into two halves, and each half is given to its nearest of a few
centroids.  The pair of centroids is the vector's cell, so that ``k`` centroids a
half make ``k * k`` fine cells.  A query ranks both lists of centroids by their
inner product with its own halves and takes cells in the order of the summed
products from a heap, until they hold enough vectors.  Those are compared with the
query exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from healthspark.sources.tables import read_table

#: Vectors to which the centroids are fitted, at most.
TRAINING_ROWS = 4000
CENTROIDS = 64
#: Share of all vectors that a query's cells hold at least, and the least number.
#: Vectors without clusters need about half for a recall of 0.9.
SEARCHED_SHARE = 0.5
SEARCHED_ROWS = 2000
#: Stored vectors and queries that a task compares at once.
BLOCK_ROWS = 4096
BLOCK_QUERIES = 8192


def fit_centroids(vectors: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Centroids of the vectors by k-means, from evenly spread starting rows."""
    if len(vectors) == 0:
        return vectors
    centroids = vectors[np.linspace(0, len(vectors) - 1, min(count, len(vectors))).astype(int)].copy()
    for _ in range(rounds):
        nearest = nearest_centroid(vectors, centroids)
        for i in range(len(centroids)):
            if (own := nearest == i).any():
                centroids[i] = vectors[own].mean(axis=0)
    return centroids


def nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(axis=1) - 2 * vectors @ centroids.T, axis=1)


def cells_to_search(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> list[int]:
    """Cells by falling sum of their two products, until they hold ``wanted`` vectors."""
    by_first, by_second = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    total = lambda i, j: -(first[by_first[i]] + second[by_second[j]])
    heap, seen, cells, held = [(total(0, 0), 0, 0)], {(0, 0)}, [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(by_first[i] * len(second) + by_second[j])
        if sizes[cell]:
            cells.append(cell)
            held += sizes[cell]
        for step in ((i + 1, j), (i, j + 1)):
            if step not in seen and step[0] < len(first) and step[1] < len(second):
                seen.add(step)
                heapq.heappush(heap, (total(*step), *step))
    return cells


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, vector`` of the rows that take part: finite, non-zero and complete."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
    return rows.where(F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0))


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column.to_numpy())


def nearest_vectors(embeddings: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` rows of ``embeddings`` with the largest inner product to each query.

    Both tables have ``vec_id, embedding``, with vectors of one length; other columns
    are ignored.  Returns ``query_id, rank, vec_id, score``, best first, ties to the
    smaller ``vec_id``.  ``score`` is the exact product in double precision.  A
    query's own ``vec_id`` is no neighbour.  Null and zero vectors, and those with a
    null or non-finite component, take no part.  Rows that repeat a ``vec_id`` count
    once, with their largest product.  Queries search enough cells to see at least
    ``SEARCHED_SHARE`` of the vectors, and every vector of a small table.
    """
    spark = embeddings.sparkSession
    vectors, asked = usable_vectors(embeddings), usable_vectors(queries)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRAINING_ROWS).toPandas()
    if sample.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    points = _matrix(sample["vector"])
    middle = (points.shape[1] + 1) // 2
    first, second = fit_centroids(points[:, :middle], CENTROIDS), fit_centroids(points[:, middle:], CENTROIDS)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                matrix = _matrix(batch.column("vector"))
                cell = nearest_centroid(matrix[:, :middle], first) * len(second) + nearest_centroid(matrix[:, middle:], second)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32))], names=["vec_id", "vector", "cell"])

    placed = vectors.mapInArrow(place, "vec_id long, vector array<double>, cell int")
    sizes = np.zeros(len(first) * len(second), dtype=np.int64)
    for row in placed.groupBy("cell").count().collect():
        sizes[row.cell] = row["count"]
    wanted = max(SEARCHED_ROWS, int(SEARCHED_SHARE * sizes.sum()))
    # Cells with neighbouring first centroids share a shelf of about a block; a shelf
    # with more vectors is cut into parts by vec_id, and so are many queries.
    shelves = min(len(first), max(1, int(sizes.sum()) // BLOCK_ROWS))
    shelf_of = np.repeat(np.arange(len(first)) * shelves // len(first), len(second))
    parts = np.maximum(1, -(-np.bincount(shelf_of, weights=sizes, minlength=shelves).astype(int) // (2 * BLOCK_ROWS)))
    groups = max(1, -(-asked.count() // BLOCK_QUERIES))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            matrix = _matrix(batch.column("vector"))
            products = matrix[:, :middle] @ first.T, matrix[:, middle:] @ second.T
            rows, cells, places = [], [], []
            for i, (a, b) in enumerate(zip(*products)):
                chosen = np.sort(np.array(cells_to_search(a, b, sizes, wanted), dtype=np.int32))
                for shelf in np.unique(shelf_of[chosen]):
                    for part in range(parts[shelf]):
                        rows.append(i)
                        cells.append(chosen[shelf_of[chosen] == shelf])
                        places.append((shelf, part))
            shelf, part = np.array(places, dtype=np.int32).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.take(pa.array(rows, pa.int64())).columns,
                    pa.array(cells, pa.list_(pa.int32())), pa.array(shelf), pa.array(part),
                ],
                names=["vec_id", "vector", "cells", "shelf", "part"],
            )

    def compare(asking: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        """The best of a block of stored vectors for each query, from the query's cells."""
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": int, "vec_id": int})
        if asking.empty or stored.empty:
            return empty
        stored = stored.sort_values(["vec_id"], ignore_index=True)
        ids, starts = np.unique(stored["vec_id"].to_numpy(), return_index=True)
        vectors, cells = _matrix(stored["vector"]), stored["cell"].to_numpy()
        found = [empty]
        for at in range(0, len(asking), 256):
            some = asking.iloc[at : at + 256]
            query_ids = some["vec_id"].to_numpy()
            searched = np.zeros((len(some), len(sizes)), dtype=bool)
            for i, chosen in enumerate(some["cells"]):
                searched[i, chosen] = True
            scores = np.where(searched[:, cells], _matrix(some["vector"]) @ vectors.T, -np.inf)
            scores = np.maximum.reduceat(scores, starts, axis=1)
            scores[query_ids[:, None] == ids] = -np.inf
            best = np.argsort(-scores, axis=1, kind="stable")[:, :count]
            rows = {"query_id": np.repeat(query_ids, best.shape[1]), "vec_id": ids[best].ravel()}
            found.append(pd.DataFrame(rows | {"score": np.take_along_axis(scores, best, axis=1).ravel()}))
        found = pd.concat(found)
        return found[np.isfinite(found["score"])]

    shelf = F.lit(shelf_of.tolist())[F.col("cell")]
    stored = (
        placed.withColumn("shelf", shelf.cast("int"))
        .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts.tolist())[F.col("shelf")]).cast("int"))
        .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    )
    routed = asked.mapInArrow(
        route, "vec_id long, vector array<double>, cells array<int>, shelf int, part int"
    ).withColumn("turn", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
    block = ["shelf", "part", "turn"]
    near = (
        routed.groupBy(block).cogroup(stored.groupBy(block))
        .applyInPandas(compare, "query_id long, vec_id long, score double")
    )
    near = near.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score"
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` to each one whose ``vec_id`` is divisible by 20."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return nearest_vectors(embeddings, embeddings.where("vec_id % 20 = 0"))
