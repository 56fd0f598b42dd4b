"""Connected components: cluster members that are transitively linked by shared values.

Edges are rewired by alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) until every node points directly to the smallest
node in its component. In practice this takes a logarithmic number of iterations, even on long
chains. No step generates all pairs within a group or collects a node's neighbours in one task.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnotnull

from starclean.operators.lookup import lookup
from starclean.runtime.scratch import materialize

# A left join function with the same signature as ``lookup``.
Join = Callable[..., DataFrame]


def cluster_by_shared_value(df: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """Return each non-null id with its ``cluster_id`` (the smallest id) and ``cluster_size``.

    Ids are linked when they share a value in ``value_col``. Null values create no edges.
    """
    pairs = materialize(
        df.filter(isnotnull(id_col)).select(id_col, value_col).distinct()
    )
    values = pairs.toDF("node", "shared").dropna()
    min_nodes = values.groupBy("shared").agg(
        F.min("node").alias("link"), count("*").alias("n")
    )
    min_nodes = materialize(min_nodes.filter("n > 1").drop("n"))
    edges = lookup(values, min_nodes, ["shared"], spread_by="node").filter(
        "link < node"
    )
    stars = connected_components(edges.select("node", "link"))

    all_edges = pairs.select(id_col, id_col).union(stars).toDF(id_col, "link")
    members = materialize(
        all_edges.groupBy(id_col).agg(F.min("link").alias("cluster_id"))
    )
    sizes = (
        stars.groupBy("link")
        .agg(expr("count(*) + 1"))
        .toDF("cluster_id", "cluster_size")
    )
    with_sizes = lookup(members, materialize(sizes), ["cluster_id"], spread_by=id_col)
    return with_sizes.fillna({"cluster_size": 1}).select(
        id_col, "cluster_id", "cluster_size"
    )


def connected_components(edges: DataFrame, join: Join = lookup) -> DataFrame:
    """Rewire (``node``, smaller ``link``) edges until each points to its component's minimum.

    The minimum node itself has no output row.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges, join)), join))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple outgoing edges, or both outgoing and incoming edges."""
    endpoints = edges.selectExpr("stack(2, node, true, link, false) AS (id, points)")
    nodes = endpoints.groupBy("id").agg(
        expr("bool_or(points) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def _min_link_per_node(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("node").agg(F.min("link").alias("smallest")))


def _large_star(edges: DataFrame, join: Join) -> DataFrame:
    """Redirect each edge to its target's own smallest ``link``, if it has one."""
    min_links = _min_link_per_node(edges).toDF("link", "smallest")
    joined = join(edges, min_links, ["link"], spread_by="node")
    return joined.selectExpr("node", "coalesce(smallest, link) AS link").distinct()


def _small_star(edges: DataFrame, join: Join) -> DataFrame:
    """Keep each node's edge to its smallest target and connect its other targets to that one."""
    joined = join(edges, _min_link_per_node(edges), ["node"], spread_by="link")
    rewired = joined.selectExpr(
        "IF(link = smallest, node, link) AS node", "smallest AS link"
    )
    return rewired.distinct()
