"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected components in MapReduce and beyond" (2014).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellwork.functions.columns import explode_rows
from spellwork.operators.joins import small_lookup_join
from spellwork.runtime import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``parent``, the minimum ID in its component.

    Component roots have no row of their own. Long chains converge in a logarithmic number of iterations, and the
    edges of a high-degree node are never collected into a single task.
    """
    edges = _clean_edges(
        edge_list.select(F.greatest(*edge_list.columns), F.least(*edge_list.columns))
    )
    while True:
        num_children, num_unconverged = _convergence_counts(edges)
        if not num_unconverged:
            return edges
        min_parents = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "least")
        large_star = small_lookup_join(
            edges, min_parents, ["parent"], how="left", at_most=num_children
        )
        large_star = large_star.select(
            "node", F.coalesce("least", "parent").alias("parent")
        )

        min_parents = large_star.groupBy("node").agg(F.min("parent").alias("least"))
        new_child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
            F.col("parent")
        )
        edges = _clean_edges(
            small_lookup_join(
                large_star, min_parents, ["node"], at_most=num_children
            ).select(new_child, "least")
        )


def _clean_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.toDF("node", "parent").filter("node != parent").distinct())


def _convergence_counts(edges: DataFrame) -> tuple[int, int]:
    """Count the child nodes, and those with degree above 1. The latter is 0 once every component is a star."""
    endpoints = edges.select(
        explode_rows(
            {"id": F.col(name), "is_child": name == "node"}
            for name in ("node", "parent")
        )
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("edges")
    )
    return (
        degrees.filter("is_child")
        .agg(F.count("*"), F.count_if(F.col("edges") > 1))
        .first()
    )
