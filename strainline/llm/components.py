"""Connected components, using union-find within a task and star contraction across tasks."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainline.functions.rows import explode_rows
from strainline.llm.joins import skew_join
from strainline.sources.scratch import materialize


class UnionFind:
    """Vectorized union-find over the node ids in ``[0, size)``."""

    def __init__(self, size: int):
        self._parents = np.arange(size)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's root, which is the smallest node id in its component."""
        parents, current = self._parents, nodes
        while not np.array_equal(grandparents := parents[parents[current]], current):
            parents[current] = grandparents
            current = grandparents
        parents[nodes] = current
        return current

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the components of ``left[i]`` and ``right[i]`` for each ``i``."""
        while len(left):
            left, right = self.roots(left), self.roots(right)
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Reduce edges from ``node`` to a smaller ``root`` to one per node, to its component's minimum.

    Alternates large-star and small-star steps (Kiveris et al., 2014). The edge count never
    increases, and the number of iterations grows only logarithmically with component size.
    """
    node = F.col("node")
    root = F.col("root")
    min_neighbour = F.col("lowest")
    while True:
        edges_df = materialize(edges_df, "links")
        endpoints_df = edges_df.select(
            explode_rows([{"end": node, "below": root}, {"end": root, "below": None}])
        )
        endpoints_df = endpoints_df.groupBy(F.col("end").alias("root")).agg(
            F.min("below").alias("lowest"),
            F.count("below").alias("links_down"),
            F.count_if(F.col("below").isNull()).alias("links_up"),
        )
        non_leaf_df = materialize(
            endpoints_df.filter("links_down + links_up > 1"), "forks"
        )
        if non_leaf_df.filter("links_down > 0").isEmpty():
            return edges_df
        # Large-star: redirect each edge from its root to that root's minimum neighbour.
        large_star_df = skew_join(edges_df, non_leaf_df, ["root"], "links_up", "left")
        large_star_df = large_star_df.select(
            node, F.coalesce(min_neighbour, root).alias("root")
        )
        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        min_roots_df = large_star_df.groupBy("node").agg(F.min(root).alias("lowest"))
        new_node = F.when(root == min_neighbour, node).otherwise(root).alias("node")
        edges_df = (
            large_star_df.join(min_roots_df, "node")
            .select(new_node, min_neighbour.alias("root"))
            .distinct()
        )
