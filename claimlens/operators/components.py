"""Compute connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never grows, and
each iteration roughly halves the length of any path. An edge points from a ``node`` to a ``parent`` with a smaller ID.
"""

from pyspark.sql import DataFrame

from claimlens.functions.sql import explode_rows, aggregate_by, filter_without_pushdown
from claimlens.operators.skew import with_group_aggregates
from claimlens.storage import RollingCheckpoint, materialize_table


def with_component(
    members: DataFrame, links: DataFrame, id_col: str, link_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the minimum member ID reachable through shared ``link_col`` values.

    ``links`` maps members to values. Members that share a value are connected to its minimum member ID rather than
    pairwise, so even a very common value adds only one edge per member.
    """
    pairs = materialize_table(links.select(id_col, link_col).dropna().distinct())
    with_parent = with_group_aggregates(
        pairs, [link_col], id_col, parent=f"min({id_col})"
    )
    edges = filter_without_pushdown(
        with_parent.selectExpr(f"{id_col} AS node", "parent"), "node <> parent"
    )
    with_root = members.join(
        find_component_roots(edges).withColumnRenamed("node", id_col), id_col, "left"
    )
    return with_root.selectExpr(
        "* EXCEPT (parent)", f"coalesce(parent, {id_col}) AS {output_col}"
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its component, as ``parent``. The roots themselves have no row."""
    checkpoint = RollingCheckpoint()
    edges = checkpoint.store(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint.store(_small_star(_large_star(edges)))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        explode_rows(
            [
                {"centre": "node", "other": "parent"},
                {"centre": "parent", "other": "node"},
            ]
        )
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min = with_group_aggregates(
        _symmetrize_edges(edges),
        ["centre"],
        "other",
        lowest="min(least(centre, other))",
    )
    return (
        with_min.filter("other > centre")
        .selectExpr("other AS node", "lowest AS parent")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    with_min = with_group_aggregates(edges, ["node"], "parent", lowest="min(parent)")
    return with_min.selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has no other neighbour."""
    degrees = aggregate_by(
        _symmetrize_edges(edges),
        ["centre"],
        degree="count(*)",
        parents="count_if(other < centre)",
    )
    return degrees.filter("parents > 0 AND degree > 1").isEmpty()
