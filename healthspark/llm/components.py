"""Connected components of a large link table, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthspark.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node it can reach.

    ``links`` has long columns ``a`` and ``b``; direction, repeats, self-links
    and nulls don't matter.  Returns ``node, component`` for each node that has
    a link to another one (none for an empty table).

    Each round hangs every node's larger neighbours below its smallest
    neighbour, then does the same for its smaller ones (alternating large and
    small stars), until nothing changes.  The rounds grow with the logarithm of
    the longest chain, and each is cut off in the shared checkpoint folder.
    """
    edges = cut_lineage(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    state = _state(edges)
    while state[0]:
        edges = cut_lineage(_small_star(_large_star(edges)))
        previous, state = state, _state(edges)
        if state == previous:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct()
    )


def _state(edges: DataFrame) -> tuple:
    """Row count and order-free checksum: equal when a round changed nothing."""
    row = edges.agg(
        F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    ).first()
    return tuple(row)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v"), F.col("u")))
    smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    # Only neighbours above the node move; each goes to the node's minimum.
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(smallest, "u")
    return (
        moved.where("v != m")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .union(smallest.select("u", "m"))
        .distinct()
    )
