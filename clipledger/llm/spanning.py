"""Build a spanning forest over the matching members of groups of any size, without enumerating all pairs.

Each task searches a tile, a bounded subset of one group, and emits one edge per member, pointing to the first member
of its connected component in that tile. Most groups fit in one tile. Larger groups are split into parts that each
include the group's first member, the hub. Members connected to the hub need no further comparison with each other, so
a large cluster of near-duplicates takes linear time. Only members not connected to the hub (``strays``) are
replicated to every part, in tile-sized batches (``visits``).

With many such members, the cost would be quadratic in the group size. In that case the caller regroups the members
using a more selective key, and only the new groups are searched. Neither path loses a match.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipledger.llm.rows import salted_join
from clipledger.llm.scratch import materialize
from clipledger.llm.tasks import map_batches
from clipledger.session import get_shuffle_partitions

TILE = ("group", "part", "visit")

# Given a member's index and candidate indices within a tile, returns a boolean mask of the matching candidates.
MatchFunction = Callable[[int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SpanningForestBuilder:
    """Connects matching group members. ``matcher`` builds a tile's match function from its members' payloads.

    Each part holds about ``tile_members`` members, or fewer if their payloads would exceed ``tile_bytes``. A group
    needs regrouping if the members not connected to its hub would fill more than ``most_visits`` tiles.
    """

    matcher: Callable[[list[bytes]], MatchFunction]
    tile_members: int
    tile_bytes: int = 2 * 2**20
    most_visits: int = 16

    def links(
        self,
        members_df: DataFrame,
        payloads_df: DataFrame,
        regroup: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return ``(node, root)`` edges with the same connected components as the matching pairs within groups.

        ``members_df`` has three columns: a long group key, a ``node``, and the node's payload ``size`` in bytes.
        ``payloads_df`` has one binary ``payload`` per ``node``. Both are scanned more than once.
        ``regroup`` maps distinct nodes to rows of ``group`` and ``node``; without it, members not connected to
        the hub are compared against every part, however many there are.
        """
        (group_key,) = members_df.drop("node", "size").columns
        groups_df = members_df.groupBy(group_key).agg(
            F.count("*").alias("count"), self._tiles("parts")
        )
        groups_df = materialize(groups_df.filter(F.col("count") > 1), "groups")
        candidates_df = salted_join(
            members_df, groups_df, group_key, spread_by="node", counted=True
        ).withColumnRenamed(group_key, "group")
        assignments_df = materialize(
            candidates_df.withColumn("part", F.pmod(F.xxhash64("node"), "parts")),
            "seats",
        )
        hubs_df = (
            assignments_df.filter(F.col("parts") > 1)
            .groupBy("group", "count", "parts")
            .agg(F.min("node").alias("node"))
        )
        hub_assignments_df = hubs_df.withColumns(
            {"part": _explode_range("parts"), "size": F.lit(0)}
        )
        first_pass_df = self._search(
            assignments_df.unionByName(hub_assignments_df).withColumn(
                "visit", F.lit(0)
            ),
            payloads_df,
        )
        first_pass_df = materialize(first_pass_df, "tile-links")
        edges_df = first_pass_df.select("node", "root")
        disconnected_df = first_pass_df.filter(
            (F.col("parts") > 1) & ~F.col("reaches_first")
        )
        if disconnected_df.isEmpty():
            return edges_df

        visits_df = materialize(
            disconnected_df.groupBy("group", "count").agg(self._tiles("visits")),
            "visits",
        )
        needs_regroup = F.col("visits") > self.most_visits
        if regroup and not visits_df.filter(needs_regroup).isEmpty():
            nodes_df = materialize(
                _join_tile_assignments(assignments_df, visits_df.filter(needs_regroup))
                .select("node", "size")
                .distinct(),
                "tangled",
            )
            regrouped_df = materialize(
                regroup(nodes_df.select("node")).join(nodes_df, "node"), "regrouped"
            )
            edges_df = edges_df.union(self.links(regrouped_df, payloads_df))
            visits_df = visits_df.filter(~needs_regroup)
        return edges_df.union(
            self._search(
                _visiting_seats(assignments_df, disconnected_df, visits_df), payloads_df
            ).select("node", "root")
        )

    def _tiles(self, alias: str) -> Column:
        clamped_size = F.greatest(
            F.least("size", F.lit(self.tile_bytes)),
            F.lit(self.tile_bytes // self.tile_members),
        )
        return F.ceil(F.sum(clamped_size) / self.tile_bytes).alias(alias)

    def _search(self, assignments_df: DataFrame, payloads_df: DataFrame) -> DataFrame:
        """Add each node's component ``root`` within its tile, and whether that root is the tile's first node."""
        joined_df = assignments_df.join(payloads_df.hint("merge"), "node").repartition(
            get_shuffle_partitions(assignments_df.sparkSession), *TILE
        )
        schema = (
            joined_df.drop("payload")
            .withColumns({"root": F.col("node"), "reaches_first": F.lit(True)})
            .schema
        )
        return map_batches(
            joined_df.sortWithinPartitions(*TILE, "node"),
            self._search_tiles,
            schema.toNullable(),
        )

    def _search_tiles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _rebatch_by_tile(batches):
            payloads = batch["payload"]
            roots = np.empty(len(batch), np.int64)
            for start, end in pairwise(offsets):
                roots[start:end] = _find_component_roots(
                    end - start, self.matcher(payloads[start:end].to_pylist())
                )
            root_nodes = batch["node"].take(
                roots + np.repeat(offsets[:-1], np.diff(offsets))
            )
            batch = batch.drop_columns("payload").append_column("root", root_nodes)
            yield batch.append_column("reaches_first", pa.array(roots == 0))


def _join_tile_assignments(assignments_df: DataFrame, visits: DataFrame) -> DataFrame:
    return salted_join(
        assignments_df.drop("count"), visits, "group", spread_by="node", counted=True
    )


def _visiting_seats(
    seated: DataFrame, strays: DataFrame, visits: DataFrame
) -> DataFrame:
    """Build tile assignments that pair each part of a group with all of its ``strays``, one batch per ``visit``."""
    part_members_df = _join_tile_assignments(seated, visits).withColumn(
        "visit", _explode_range("visits")
    )
    disconnected_df = _join_tile_assignments(strays, visits).withColumn(
        "part", _explode_range("parts")
    )
    disconnected_df = disconnected_df.withColumn(
        "visit", F.pmod(F.xxhash64("node"), "visits")
    )
    return part_members_df.select(*TILE, "node").union(
        disconnected_df.select(*TILE, "node")
    )


def _explode_range(count_column: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_column) - 1))


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rebatch sorted rows so that no tile spans batches, yielding each batch with its tile boundary offsets."""
    pending = None
    for batch in batches:
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        keys = np.column_stack([combined[name].to_numpy() for name in TILE])
        offsets = [
            0,
            *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(),
        ]
        if offsets[-1]:
            yield combined[: offsets[-1]], offsets
        pending = combined[offsets[-1] :]
    if pending is not None:
        yield pending, [0, len(pending)]


def _find_component_roots(num_members: int, match_fn: MatchFunction) -> np.ndarray:
    """Return the lowest index in each member's connected component. Visited members are dropped as candidates."""
    roots = np.arange(num_members)
    unvisited = np.arange(num_members)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_match = match_fn(frontier.pop(), unvisited)
            neighbors = unvisited[is_match]
            unvisited = unvisited[~is_match]
            roots[neighbors] = root
            frontier.extend(neighbors)
    return roots
