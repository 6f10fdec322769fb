"""Connected components of a similarity graph, comparing nodes only within given candidate groups.

Candidate pairs are never materialized as rows. Each task compares the members of a bounded-size tile and emits
a spanning forest of the matches. A group too large for one tile is partitioned into blocks. With few blocks,
each pair of blocks forms a tile. Larger groups take up to three passes, each over what is still unmerged:

1. Compare members within each block.
2. Compare members outside the group's largest component against one block of that component.
3. Compare members still outside it against all blocks of the group.

The first two passes resolve a large cluster of near-duplicates at linear cost. The third makes the result
exact, at a cost proportional to the number of remaining members times the size of their group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from seatwise.llm.arrays import find_run_offsets
from seatwise.llm.runtime import (
    Batches,
    map_batches,
    rebatch,
    materialize,
    rebatch_by_group,
)

# Up to this many blocks, replicating each member once per block is cheaper than running additional passes.
SMALL_GROUP_MAX_BLOCKS = 4
LINKS_PER_TASK = 1_000_000

_EDGE_SCHEMA = "node long, root long"


class UnionFind:
    """Union-find over the rows of a batch. Rows with the same label start in the same set."""

    def __init__(self, labels: np.ndarray) -> None:
        self._labels, self._label_of_row = np.unique(labels, return_inverse=True)
        self._root = np.arange(len(self._labels))

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            self._root[self._label_of_row[left]]
            != self._root[self._label_of_row[right]]
        )

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        left = self._label_of_row[left]
        right = self._label_of_row[right]
        root = self._root
        while (disjoint := root[left] != root[right]).any():
            left = root[left[disjoint]]
            right = root[right[disjoint]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root[root] != root).any():
                root[:] = root[root]

    def links(self) -> list[np.ndarray]:
        """Return the non-root labels and their roots, where a root is the smallest label in its set."""
        is_child = self._root != np.arange(len(self._root))
        return [self._labels[is_child], self._labels[self._root[is_child]]]


Comparison = Callable[[pa.RecordBatch, np.ndarray, UnionFind], None]


def link_within_groups(
    members: DataFrame, payloads: DataFrame, compare: Comparison
) -> DataFrame:
    """Return the components of the edges found by ``compare``, in the format of ``connected_components``.

    ``members`` has columns ``group``, ``node`` and ``load`` (the node's size as a fraction of a block).
    ``compare`` receives rows of ``payloads``, their tile offsets and a ``UnionFind``, in which it merges the
    similar rows of each tile.
    """

    def compare_tiles(batches: Batches) -> Iterator[list]:
        for batch in rebatch_by_group(batches, "tile"):
            union_find = UnionFind(batch["root"].to_numpy())
            compare(batch, find_run_offsets(batch["tile"].to_numpy()), union_find)
            yield union_find.links()

    def find_edges(tiles: DataFrame) -> DataFrame:
        tile_payloads = (
            tiles.join(payloads, "node")
            .drop("node")
            .repartition("tile")
            .sortWithinPartitions("tile", "root")
        )
        return materialize(
            map_batches(tile_payloads, compare_tiles, _EDGE_SCHEMA), "links"
        )

    groups = materialize(_deduplicate_groups(members), "groups")
    is_large = col("blocks") > SMALL_GROUP_MAX_BLOCKS
    block = _block("blocks")
    partner_blocks = when(is_large, array(block)).otherwise(
        sequence(lit(0), col("blocks") - 1)
    )
    singletons = members.join(groups, "group").withColumn("root", col("node"))
    components = connected_components(
        find_edges(_replicate_to_tiles(singletons, block, partner_blocks))
    )
    if groups.filter(is_large).isEmpty():
        return components
    unmerged_members = members.join(groups.filter(is_large), "group")
    for compare_all_blocks in (False, True):
        unmerged_members = _find_unmerged_groups(
            unmerged_members.select("group", "node", "load"), components
        )
        if unmerged_members.isEmpty():
            break
        if not (
            edges := find_edges(
                _build_cross_component_tiles(unmerged_members, compare_all_blocks)
            )
        ).isEmpty():
            components = connected_components(components.union(edges))
    return components


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to ``root``, the smallest node in its component.

    Input edges must satisfy ``node > root``. Roots have no output row of their own.

    Each task first contracts its edges locally, ``LINKS_PER_TASK`` at a time. Then, in each iteration, every
    node takes its smallest neighbour as its parent. The edge to the parent is redirected to the grandparent,
    and all other edges to the parents of their endpoints (Liu and Tarjan, 2019). Only minima are aggregated, so
    no task holds a node's adjacency list, and long paths halve in each iteration.
    """
    contract = partial(_contract_edges, LINKS_PER_TASK)
    n_partitions = edges.count() // LINKS_PER_TASK + 1
    edges = materialize(
        map_batches(edges.coalesce(n_partitions), contract, _EDGE_SCHEMA), "components"
    )
    while not _is_star_forest(edges):
        # Deriving the join key from an aggregate makes Spark shuffle both sides, so it can split skewed keys.
        parents = (
            edges.groupBy("node")
            .agg(F.max("node").alias("key"), F.min("root"))
            .drop("node")
        )
        with_parents = edges.join(parents.toDF("node", "parent"), "node").join(
            parents.toDF("root", "above"), "root", "left"
        )
        src = when(col("root") == col("parent"), col("node")).otherwise(col("parent"))
        dst = coalesce("above", "root")
        next_edges = with_parents.filter(src != dst).select(
            greatest(src, dst).alias("node"), least(src, dst).alias("root")
        )
        edges = materialize(next_edges.distinct(), "components")
    return edges


def _contract_edges(limit: int, batches: Batches) -> Iterator[list]:
    for edges in rebatch(batches, lambda batch: np.ones(len(batch), np.int8), limit):
        union_find = UnionFind(np.concatenate([edges["node"], edges["root"]]))
        row_ids = np.arange(len(edges))
        union_find.join(row_ids, row_ids + len(edges))
        yield union_find.links()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every ``node`` has exactly one outgoing edge, pointing to a root that has none."""
    endpoints = edges.select("node", lit(True).alias("is_linked")).union(
        edges.select("root", lit(False))
    )
    role_count = count_if("is_linked") + bool_or(~col("is_linked")).cast("int")
    return (
        endpoints.groupBy("node")
        .agg(role_count.alias("roles"))
        .filter("roles > 1")
        .isEmpty()
    )


def _deduplicate_groups(members: DataFrame) -> DataFrame:
    """Return groups of at least two nodes with their number of ``blocks``, deduplicated by member set."""
    group_stats = members.groupBy("group").agg(
        F.min("node").alias("first"),
        F.max("node").alias("last"),
        bit_xor(xxhash64("node")).alias("signature"),
        ceil(F.sum("load")).alias("blocks"),
    )
    by_signature = group_stats.filter(col("first") < col("last")).groupBy(
        "first", "last", "signature"
    )
    return by_signature.agg(
        F.min("group").alias("group"), F.max("blocks").alias("blocks")
    ).select("group", "blocks")


def _find_unmerged_groups(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of groups that span multiple components, with block counts inside and outside the largest."""
    labelled = members.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    component_loads = labelled.groupBy("group", "root").agg(F.sum("load").alias("load"))
    group_stats = component_loads.groupBy("group").agg(
        F.max(struct("load", "root"))["root"].alias("largest"),
        ceil(F.max("load")).alias("inner_blocks"),
        ceil(F.sum("load") - F.max("load")).alias("outer_blocks"),
    )
    return materialize(
        labelled.join(
            materialize(group_stats.filter(col("outer_blocks") > 0), "groups"), "group"
        ),
        "members",
    )


def _build_cross_component_tiles(
    members: DataFrame, compare_all_blocks: bool
) -> DataFrame:
    """Build tiles from block pairs. Block ids count up from 0 outside the largest component, down from -1 inside."""
    in_largest = col("root") == col("largest")
    block = when(in_largest, -1 - _block("inner_blocks")).otherwise(
        _block("outer_blocks")
    )
    last_outer_block = col("outer_blocks") - 1
    if compare_all_blocks:
        partner_blocks = sequence(
            when(in_largest, 0).otherwise(-col("inner_blocks")), last_outer_block
        )
    else:
        partner_blocks = when(~in_largest, array(lit(-1))).when(
            block == -1, sequence(lit(0), last_outer_block)
        )
    return _replicate_to_tiles(members, block, partner_blocks)


def _replicate_to_tiles(
    members: DataFrame, block: Column, partner_blocks: Column
) -> DataFrame:
    """Replicate each member once for every block that its own block is compared with."""
    replicated = members.select(
        "group",
        "node",
        "root",
        block.alias("block"),
        explode(partner_blocks).alias("partner"),
    )
    tile_id = xxhash64("group", least("block", "partner"), greatest("block", "partner"))
    return replicated.select(tile_id.alias("tile"), "node", "root")


def _block(block_count_column: str) -> Column:
    return pmod(xxhash64("node", "group"), col(block_count_column))
