"""Find connected components of similar items without enumerating all pairs within a component."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.operators.skew import lookup_join
from foldwise.session import ScratchTable, materialize_to_storage

TILE_KEYS = ["bucket", "probe_slice", "member_slice"]
# Takes the probes and members of every tile and returns the linked node pairs as columns ``a`` and ``b``.
Matcher = Callable[[DataFrame, DataFrame], DataFrame]


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``group``, the smallest node in its component, given edges ``a``-``b``.

    The smallest node of each component is omitted from the result.

    Each iteration shortcuts a node's edge to its smallest neighbour by one hop and reassigns its other
    edges to that neighbour (based on Liu and Tarjan, 2019). The edge count never grows, path lengths
    halve, and high-degree nodes only go through partial aggregates and joins that Spark can split.
    """

    def materialize_edges(
        df: DataFrame, src: Column, dst: Column, changed: Column
    ) -> ScratchTable:
        by_edge = df.filter(src != dst).groupBy(
            F.greatest(src, dst).alias("node"), F.least(src, dst).alias("group")
        )
        return ScratchTable(by_edge.agg(F.max(changed).alias("moved")))

    edges = materialize_edges(links, F.col("a"), F.col("b"), F.lit(True))
    while not edges.rows.filter("moved").isEmpty():
        min_neighbours = edges.rows.groupBy("node").agg(
            F.min("group").alias("smallest")
        )
        joined_df = lookup_join(
            lookup_join(edges.rows, min_neighbours, ["node"]),
            min_neighbours.toDF("group", "ahead"),
            ["group"],
            "left",
        )
        is_reassigned = F.col("group") != F.col("smallest")
        new_src = F.when(is_reassigned, F.col("smallest")).otherwise(F.col("node"))
        next_edges = materialize_edges(
            joined_df,
            new_src,
            F.coalesce("ahead", "group"),
            is_reassigned | F.col("ahead").isNotNull(),
        )
        edges.discard()
        edges = next_edges
    return edges.rows.select("node", "group")


def with_group(
    df: DataFrame, groups: DataFrame, node_col: str = "node", group_col: str = "group"
) -> DataFrame:
    """Add each node's group as ``group_col``, defaulting to the node itself if it is not in ``groups``."""
    return lookup_join(
        df, groups.toDF(node_col, group_col), [node_col], "left"
    ).withColumn(group_col, F.coalesce(group_col, node_col))


class CandidateBuckets:
    """Nodes bucketed so that every candidate pair shares at least one bucket.

    ``entries`` must have ``bucket``, ``node`` and ``rank`` columns, plus any the matcher needs. The node
    with the lowest rank, ideally the most representative one, is the bucket's leader. Buckets are split
    into slices of about ``slice_size`` nodes and compared in tiles (pairs of slices), so no task has to
    hold an entire large bucket.
    """

    def __init__(self, entries: DataFrame, slice_size: int):
        self._slices = F.ceil(F.count("*") / slice_size)
        leader = F.min(F.struct("rank", "node"))["node"]
        buckets = entries.groupBy("bucket").agg(
            leader.alias("leader"),
            self._slices.alias("member_slices"),
            F.count("*").alias("n_nodes"),
        )
        self._entries = materialize_to_storage(
            lookup_join(
                entries, buckets.filter("n_nodes > 1").drop("n_nodes"), ["bucket"]
            )
        )

    def groups(self, matcher: Matcher, links_whole_tiles: bool = False) -> DataFrame:
        """Return the connected components that an all-pairs comparison within each bucket would produce.

        The first pass compares every node with its bucket's leader, which links a bucket of duplicates in
        linear time. The second pass compares only nodes outside their leader's group with all the others.
        Set ``links_whole_tiles`` if ``matcher`` also links the members of a tile with each other, so that
        single-slice buckets can skip the second pass.
        """
        singletons = self._entries.withColumns(
            {"group": F.col("node"), "probe_slices": F.lit(1)}
        )
        groups = connected_components(
            matcher(
                *_assign_tiles(
                    singletons.filter("node = leader"),
                    singletons.filter("node != leader"),
                )
            )
        )

        pending_df = self._entries.filter("node != leader")
        if links_whole_tiles:
            pending_df = pending_df.filter("member_slices > 1")
        if pending_df.isEmpty():
            return groups
        members = materialize_to_storage(
            with_group(with_group(pending_df, groups), groups, "leader", "leader_group")
        )
        outside_leader_group = F.col("group") != F.col("leader_group")
        probe_slice_counts = (
            members.filter(outside_leader_group)
            .groupBy("bucket")
            .agg(self._slices.alias("probe_slices"))
        )
        members = lookup_join(members, probe_slice_counts, ["bucket"])
        new_links = materialize_to_storage(
            matcher(
                *_assign_tiles(members.filter(outside_leader_group), members)
            ).select("a", "b")
        )
        return (
            groups
            if new_links.isEmpty()
            else connected_components(groups.toDF("a", "b").union(new_links))
        )

    def all_links(self, matcher: Matcher) -> DataFrame:
        """Run ``matcher`` on all pairs within each bucket. Quadratic in the size of a near-duplicate group."""
        all_entries = self._entries.withColumns(
            {"group": F.col("node"), "probe_slices": F.col("member_slices")}
        )
        return matcher(*_assign_tiles(all_entries, all_entries))


def _assign_tiles(probes: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add the ``TILE_KEYS`` columns to both sides so each probe-member pair in a bucket shares exactly one tile."""

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted_df = df.withColumn(
            salt_col, F.pmod(F.xxhash64("node"), F.col(f"{salt_col}s"))
        )
        return salted_df.withColumn(
            replica_col,
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{replica_col}s") - 1)),
        )

    return salt_and_replicate(
        probes, "probe_slice", "member_slice"
    ), salt_and_replicate(members, "member_slice", "probe_slice")
