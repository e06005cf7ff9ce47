"""Connected components of large undirected graphs with DataFrame operations.

The alternating large-star / small-star algorithm (Kiveris et al., "Connected Components
in MapReduce and Beyond", SoCC 2014) turns every component into a star around its
smallest node in O(log^2 n) rounds, however long the chains are.  Each round is one
``min`` aggregation per node and one join; hub nodes are combined map-side in the
aggregation and split by adaptive skew handling in the join.  The edge set is
checkpointed every round so the lineage stays short.

Node ids may be of any orderable type (strings, numbers, structs); the component of a
node is the smallest id in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint


def star_edges(members: DataFrame, group_col: str, node_col: str) -> DataFrame:
    """Edges joining every member of a group to the group's smallest member.

    This keeps a group connected with one edge per member instead of one per pair.
    """
    smallest = members.groupBy(group_col).agg(F.min(node_col).alias("_hub"))
    return (
        members.join(smallest, group_col)
        .select(F.col(node_col).alias("src"), F.col("_hub").alias("dst"))
        .where(F.col("src") != F.col("dst"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    )
    hub = both.groupBy("u").agg(F.min("v").alias("_m")).select("u", F.least("u", "_m").alias("m"))
    return (
        both.join(hub, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")
    ).where(F.col("u") != F.col("v"))
    hub = oriented.groupBy("u").agg(F.min("v").alias("m"))
    spokes = oriented.join(hub, "u").select(F.col("v").alias("src"), F.col("m").alias("dst"))
    centre = hub.select(F.col("u").alias("src"), F.col("m").alias("dst"))
    return spokes.unionByName(centre).where(F.col("src") != F.col("dst")).distinct()


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns src, dst) and of ``nodes``
    (column node); the component is the smallest node id it contains."""
    current = reliable_checkpoint(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    unchanged = False
    while not unchanged:
        nxt = reliable_checkpoint(_small_star(_large_star(current)))
        # Both edge sets are distinct, so they are equal when neither has an edge the
        # other lacks; one job tests both directions.
        unchanged = nxt.exceptAll(current).unionByName(current.exceptAll(nxt)).isEmpty()
        current = nxt
    both = current.select(F.col("src").alias("node"), F.col("dst").alias("other")).unionByName(
        current.select(F.col("dst").alias("node"), F.col("src").alias("other"))
    )
    labelled = both.groupBy("node").agg(F.min("other").alias("_m")).select(
        "node", F.least("node", "_m").alias("component")
    )
    if nodes is not None:
        lonely = nodes.select("node").distinct().join(labelled.select("node"), "node", "left_anti")
        labelled = labelled.unionByName(lonely.select("node", F.col("node").alias("component")))
    return labelled


def with_component_size(labelled: DataFrame) -> DataFrame:
    """Add ``component_size``, the number of nodes sharing each node's component."""
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component")
