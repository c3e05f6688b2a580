"""Connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldspar.llm.tasks import stored
from foldspar.operators.joins import join_dimensions, lookup


def _deduplicate_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    canonical_edges = edges.select(
        F.least(src_col, dst_col).alias("a"), F.greatest(src_col, dst_col).alias("b")
    )
    return stored(canonical_edges.filter("a < b").distinct())


def _select_parents(edges: DataFrame, level: int) -> DataFrame:
    """Select each node's parent as the minimum of itself and its neighbours.

    Even levels order by node ID, which collapses a star centred on its smallest node in one step.
    Odd levels order by hash, which shrinks chains by a constant factor.
    """
    pairs = [
        F.struct(F.col(x).alias("node"), F.col(y).alias("near"))
        for x in "ab"
        for y in "ab"
    ]
    sort_key = F.xxhash64("near", F.lit(level)) if level % 2 else F.col("near")
    neighbours = edges.select(F.inline(F.array(*pairs)))
    return stored(
        neighbours.groupBy("node").agg(F.min_by("near", sort_key).alias("label"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in the `a`-`b` edge list with its component's representative as `label`.

    Each level merges nodes into their parents and materialises the remaining edges, so the work
    shrinks geometrically. Neighbourhoods are only aggregated, and high-degree nodes are salted.
    """
    edges = _deduplicate_edges(edges, "a", "b")
    levels = []
    while not levels or not edges.isEmpty():
        parents = _select_parents(edges, len(levels))
        levels.append(parents)
        parent_lookups = [
            (parents.toDF(endpoint, f"new_{endpoint}"), endpoint) for endpoint in "ab"
        ]
        edges = _deduplicate_edges(
            join_dimensions(edges, parent_lookups), "new_a", "new_b"
        )
    labels = levels.pop()
    for parents in reversed(levels):
        joined_df = lookup(parents, labels.toDF("label", "final"), ["label"])
        labels = stored(joined_df.selectExpr("node", "coalesce(final, label) AS label"))
    return labels
