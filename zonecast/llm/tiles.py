"""Tiled multiplication of incidence matrix blocks, where each tile is a pair of panels of bounded size."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from zonecast.functions.expressions import aggregate, derive, project
from zonecast.llm.cliques import find_isolated_members, find_clique_members
from zonecast.llm.components import connected_components
from zonecast.llm.incidence import JaccardRule, incidence_product, label_components
from zonecast.llm.ragged import RaggedArray
from zonecast.llm.staging import StagingArea, StagedTable, lookup, bloom_filtered_lookup
from zonecast.llm.texts import slices
from zonecast.operators.sizing import shuffle_partitions

PANEL_ROWS = 1024
"""Approximate maximum number of sets per panel. A large set counts once per ``SHINGLES_PER_ROW`` shingles."""
SHINGLES_PER_ROW = 1024

# Split medium-sized blocks into this many panels for parallelism, unless the panels would be too small.
_MIN_PANELS = 12
_MIN_PANEL_FRACTION = 1 / 8
_SHELVES_PER_BAND = 4


@dataclass(frozen=True)
class BlockProduct:
    """Finds similarity links within blocks, for ``texts`` (row_key, text) with at most ``n_sets`` distinct sets.

    ``members`` has one row per shingle set: block, node, row_key, copies, n_shingles, set_check, and two flags
    for sets that need not be compared with each other: ``settled`` sets are known to be connected, and ``aloof``
    (isolated) sets cannot link. Results have one row per tile and linked set: ``node``, ``root`` (the smallest
    node reachable within the tile), and ``links`` (the number of rows it links to).
    """

    texts: DataFrame
    similarity: JaccardRule
    panel_rows: int
    stage: StagingArea
    n_sets: int

    def all_links(self, members: DataFrame) -> DataFrame:
        """Find every link exactly once. Links within an oversized block's clique are counted as one extra tile."""
        oversized = self._giants(members)
        if not oversized.count:
            return self._multiply(self._tiles(members))
        oversized_members = self._store(lookup(members, oversized, "block"))
        clique_nodes = self._store(
            find_clique_members(
                self.texts, oversized_members, self.similarity, self.stage
            )
        )
        cliques = self._store(
            aggregate(
                clique_nodes.rows, ["block"], root="min(node)", n_rows="sum(copies)"
            )
        )
        clique_links = project(
            lookup(clique_nodes.rows, cliques, "block"),
            "node",
            "root",
            links="n_rows - copies",
        )
        flagged = lookup(
            self._marked_aloof(members, oversized_members),
            clique_nodes.select("node", in_clique="true"),
            "node",
            "left",
        )
        other_links = self._multiply(
            self._tiles(derive(flagged, settled="in_clique IS NOT NULL"))
        )
        return clique_links.where("links > 0").unionByName(other_links)

    def spanning_links(self, members: DataFrame) -> DataFrame:
        """Find a subset of the links that yields the same connected components."""
        oversized = self._giants(members)
        if not oversized.count:
            return self._multiply(self._tiles(members))
        members = self._marked_aloof(
            members, self._store(lookup(members, oversized, "block"))
        )
        seed_links = self.stage(
            self._multiply(
                self._tiles(lookup(members, oversized, "block"), first_panels_only=True)
            )
        ).rows
        components = connected_components(
            project(seed_links, a="node", b="root"), self.stage
        )
        with_root = derive(
            lookup(members, components, "node", "left"), root="coalesce(root, node)"
        )
        component_sizes = aggregate(with_root, ["block", "root"], n="count(1)").where(
            "n > 1"
        )
        largest_components = self._store(
            aggregate(component_sizes, ["block"], core="max_by(root, n)")
        )
        flagged = derive(
            lookup(with_root, largest_components, "block", "left"),
            settled="root <=> core",
        )
        return seed_links.unionByName(self._multiply(self._tiles(flagged)))

    def _giants(self, members: DataFrame) -> StagedTable:
        sizes = aggregate(members, ["block"], n_sets="count(1)")
        return self._store(sizes.where(f"n_sets > {_MIN_PANELS * self.panel_rows}"))

    def _marked_aloof(
        self, members: DataFrame, oversized_members: StagedTable
    ) -> DataFrame:
        """Flag isolated sets for separate bucketing only in blocks where they fill a panel, as each panel adds tiles."""
        isolated = self._store(
            find_isolated_members(self.texts, oversized_members, self.similarity)
        )
        eligible_blocks = self._store(
            aggregate(isolated.rows, ["block"], n="count(1)").where(
                f"n > {self.panel_rows}"
            )
        )
        if not eligible_blocks.count:
            return members
        flags = self._store(
            project(
                lookup(isolated.rows, eligible_blocks, "block"), "node", found="true"
            )
        )
        return derive(
            lookup(members, flags, "node", "left"), aloof="found IS NOT NULL"
        ).drop("found")

    def _store(self, df: DataFrame) -> StagedTable:
        return self.stage(df, at_most=self.n_sets)

    def _tiles(self, members: DataFrame, first_panels_only: bool = False) -> DataFrame:
        """Replicate each member's text to every tile that includes its panel.

        A large block is first split into bands by set size, since sets that are two bands apart cannot link.
        Each band is bucketed by its sets' flags (the ``shelf`` column), and each bucket is hash-partitioned into panels.
        """
        ratio = max(100.1 / self.similarity.percent, 1.05)
        band = f"int(log({ratio}, n_shingles))"
        members = derive(
            members,
            shelf=f"{_SHELVES_PER_BAND} * {band} + 2 * int(aloof) + int(settled)",
        )
        load = f"sum(greatest(n_shingles, {SHINGLES_PER_ROW})) / {SHINGLES_PER_ROW * self.panel_rows}"
        loads = derive(
            aggregate(members, ["block", "shelf"], load=load),
            total="sum(load) OVER (PARTITION BY block)",
        )
        panel_load = (
            f"least(1, greatest({_MIN_PANEL_FRACTION}D, total / {_MIN_PANELS}))"
        )
        layouts = aggregate(
            loads.where(f"total > {2 * _MIN_PANEL_FRACTION}D"),
            ["block"],
            parts=f"map_from_entries(collect_list(struct(shelf, int(ceil(load / {panel_load})))))",
        )
        members = lookup(members, self._store(layouts), "block", "left")
        members = derive(
            members,
            shelf="if(parts IS NULL, 0, shelf)",
            parts="coalesce(parts, map(0, 1))",
        )
        band_distance = (
            f"abs(other.key div {_SHELVES_PER_BAND} - shelf div {_SHELVES_PER_BAND})"
        )
        may_link = (
            f"{band_distance} <= 1 AND (other.key & shelf) % {_SHELVES_PER_BAND} = 0"
        )
        base_cols = ("block", "node", "copies")
        assignments = project(
            members,
            *base_cols,
            "row_key",
            "shelf",
            part="pmod(set_check, parts[shelf])",
            near=f"filter(map_entries(parts), other -> {may_link})",
        )
        candidates = self._store(assignments.where("size(near) > 0"))
        with_text = bloom_filtered_lookup(
            self.texts, candidates, "row_key"
        ).dropDuplicates(["node"])
        last = (
            "if(part > 0, 0, other.value - 1)"
            if first_panels_only
            else "other.value - 1"
        )
        panels = f"transform(near, other -> transform(sequence(0, {last}), i -> shiftleft(bigint(other.key), 32) + i))"
        pairs = derive(
            with_text,
            panel="shiftleft(bigint(shelf), 32) + part",
            partner=f"explode(flatten({panels}))",
        )
        return project(
            pairs,
            *base_cols,
            "panel",
            "text",
            low="least(panel, partner)",
            high="greatest(panel, partner)",
        )

    def _multiply(self, tiles: DataFrame) -> DataFrame:
        similarity = self.similarity

        def multiply_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("node")
            node, copies, panel = (
                tile[name].to_numpy() for name in ("node", "copies", "panel")
            )
            sets = RaggedArray.stack(
                [similarity.sets(batch["text"]) for batch in slices(tile.to_batches())]
            )
            left, right = (
                np.flatnonzero(panel == tile[side][0].as_py())
                for side in ("low", "high")
            )
            overlaps = incidence_product(sets.take(left), sets.take(right))
            a, b = np.nonzero(
                overlaps
                >= similarity.least_overlap(
                    sets.lengths[left, None], sets.lengths[right]
                )
            )
            a, b = left[a], right[b]
            dedup_mask = (a < b) | (panel[a] != panel[b])
            a, b = a[dedup_mask], b[dedup_mask]
            links = (
                np.bincount(a, copies[b], len(node))
                + np.bincount(b, copies[a], len(node))
            ).astype(np.int64)
            root = node[label_components(len(node), a, b)]
            return pa.table({"node": node, "root": root, "links": links}).filter(
                links > 0
            )

        # Range partitioning balances rows across tasks; hash partitioning could put several large tiles in one task.
        keys = ("block", "low", "high")
        groups = tiles.repartitionByRange(
            shuffle_partitions(tiles.sparkSession), *keys
        ).groupBy(*keys)
        return groups.applyInArrow(
            multiply_tile, "node bigint, root bigint, links bigint"
        )
