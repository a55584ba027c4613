"""Near-duplicate vector detection with a forest of random-projection spill trees (Liu et al., 2004).

Each node splits its vectors by the sign of a random projection, and vectors near the boundary go to both children.
The direction is derived from the node id, so every task builds the same trees without storing or broadcasting them.

Splitting cannot break up a large cluster of near-duplicates. However, vectors within half the threshold angle of a
common centroid all link with each other. Links within such a *core* are counted without pairwise comparison, and its
members are compared only with the other points in their leaves.

Points are replicated to each of their leaves, so leaves receive compact sketches, which prune most pairs with no
false negatives. Full vectors are shuffled for verification only for candidates, and usually to a single leaf.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.blocks import annotate
from orderloom.llm.expressions import let
from orderloom.llm.ragged import to_list_array, splitmix64_hash
from orderloom.llm.tiles import TILE_COLUMNS, replicate_to_tiles, union_links
from orderloom.llm.vectors import (
    SKETCH_SCHEMA,
    as_matrix,
    cosine_similarity_matrix,
    candidate_pair_mask,
    sketched,
)
from orderloom.operators.components import connected_components
from orderloom.operators.joins import join_salted, with_group_aggregates
from orderloom.scratch import materialize

_DIRECTIONS = 512
_BLOCK_COMPONENTS = 1 << 17
_LEAVES_PER_BATCH = 2048
_CANDIDATES_SCHEMA = "point long, core long, node long, lane int, low_lane int, high_lane int, company long"


@dataclass(frozen=True)
class ForestConfig:
    """Spill forest settings. Two vectors link if their cosine similarity is at least ``min_cosine``.

    Tree depth targets ``leaf_rows`` rows per leaf. Deeper trees separate more pairs, so each label gets enough trees
    to find a pair exactly at the threshold with probability ``recall``, and at least ``min_trees``. ``spill`` is the
    overlap margin on each side of a split, in standard deviations of a projection.

    A leaf larger than ``lane_rows`` is compared exhaustively, in tiles. If it reduces work, such a leaf is first split
    into its own subforest, for up to ``passes`` passes in total. ``recall`` applies to all passes combined.
    """

    min_cosine: float = 0.93
    recall: float = 0.99
    min_trees: int = 6
    spill: float = 0.1
    leaf_rows: int = 256
    lane_rows: int = 768
    passes: int = 3
    seed: int = 0

    @property
    def core_cosine(self) -> float:
        """The cosine of half the threshold angle, plus a margin for rounding error."""
        return math.sqrt((1 + self.min_cosine) / 2) + 1e-9

    def levels(self, size: Column) -> Column:
        return F.greatest(F.ceil(F.log2(size / self.leaf_rows)), F.lit(1))

    def trees(self, size: Column) -> Column:
        normal = NormalDist()
        distance = math.sqrt(max(2 - 2 * self.min_cosine, 1e-12))
        overlap = 2 * self.spill / distance
        split_prob = (
            2
            * distance
            * normal.pdf(0)
            * (normal.pdf(overlap) - overlap * normal.cdf(-overlap))
        )
        # A tree finds a pair only if the subforests built in later passes also keep the pair together.
        subforest_recall = self.recall ** max(self.passes - 1, 0)
        tree_miss_prob = 1 - subforest_recall * F.pow(
            F.lit(1 - max(split_prob, 1e-9)), self.levels(size)
        )
        return F.greatest(
            F.ceil(math.log(1 - self.recall) / F.log(tree_miss_prob)),
            F.lit(self.min_trees),
        )


def embedding_components(
    embeddings: DataFrame, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Cluster near-duplicate rows of ``embeddings`` (``vec_id``, ``embedding``, ``label``) within each label.

    Returns for each row ``vec_id``, ``n_links`` (the number of directly linked rows), ``component_id`` (the lowest id
    in its connected component) and ``kept`` (whether that id is its own). Every link is verified in double precision.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or non-finite element.
    Vectors of different lengths never link. Identical vectors are deduplicated before the search, and duplicate rows
    link with each other. A component's id is null only if all its ids are null. Other columns are ignored, and empty
    input returns no rows.
    """
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.isnotnull("label")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    digest = F.concat(
        *(
            F.xxhash64(F.lit(salt), "label", "embedding").cast("string")
            for salt in range(2)
        )
    )
    rows = embeddings.select(
        "vec_id",
        "label",
        "embedding",
        F.when(is_valid, F.unhex(F.md5(digest))).alias("digest"),
    )

    agg_exprs = [
        F.first("label").alias("label"),
        F.first("embedding").alias("embedding"),
        F.count("*").alias("copies"),
    ]
    points = rows.filter(F.isnotnull("digest")).groupBy("digest").agg(*agg_exprs)
    points = annotate(
        points, SKETCH_SCHEMA, sketched, [F.col("embedding")], _BLOCK_COMPONENTS
    )
    # Materialize the generated ids before using them, so a task retry cannot reassign them.
    point_columns = {
        "point": F.monotonically_increasing_id(),
        "dimensions": F.size("embedding"),
    }
    points = materialize(points.withColumns(point_columns))
    leaves = materialize(_assign_leaves(_assign_root_cells(points, forest), forest))
    cores = materialize(_find_dense_cores(points, leaves, forest))
    sizes = pending_sizes = _compute_leaf_sizes(leaves, cores)
    # Tiling replicates a row once per lane, while a forest replicates it at least once per tree.
    more_lanes_than_trees = F.col("size") > forest.lane_rows * forest.trees(
        F.col("size")
    )
    for _ in range(forest.passes - 1):
        if (oversized := pending_sizes.filter(more_lanes_than_trees)).isEmpty():
            break
        leaves, pending_sizes = _split_oversized_leaves(
            points, leaves, cores, oversized, forest
        )
        sizes = _compute_leaf_sizes(leaves, cores)

    core_members = with_group_aggregates(
        cores, ["core"], ["point"], members=F.sum("copies"), root=F.min("point")
    )
    verified = _verify_candidates(
        points, _candidates(points, leaves, sizes, cores, forest), forest
    )
    matches = materialize(
        verified.union(
            core_members.select("point", F.col("members") - F.col("copies"), "root")
        )
    )

    link_counts = matches.groupBy("point").agg(F.sum("links").alias("links"))
    roots = connected_components(matches.select("point", "root")).withColumnRenamed(
        "node", "point"
    )
    by_digest = points.join(
        link_counts.join(roots, "point", "left"), "point", "left"
    ).select(
        "digest",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "point").alias("root"),
    )

    linked = materialize(by_digest.filter(F.col("n_links") > 0))
    members = join_salted(rows.select("vec_id", "digest"), linked, "digest", ["vec_id"])
    with_first_id = with_group_aggregates(
        members, ["root"], ["vec_id"], first_id=F.min("vec_id")
    )
    component_id = F.when(F.isnull("root"), F.col("vec_id")).otherwise(
        F.col("first_id")
    )
    return with_first_id.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _assign_root_cells(points: DataFrame, forest: ForestConfig) -> DataFrame:
    """Add each point's initial ``cells``: the root ``node`` of each tree and the number of ``levels`` to descend."""
    group_keys = ["label", "dimensions"]
    keyed_points = points.withColumn("family", F.xxhash64(*group_keys))
    sizes = materialize(keyed_points.groupBy("family").agg(F.count("*").alias("size")))
    return join_salted(keyed_points, sizes, "family", ["point"]).withColumn(
        "cells", _build_root_cells(group_keys, forest)
    )


def _build_root_cells(group_keys: list[str], forest: ForestConfig) -> Column:
    """Build one root cell for each independent tree that a group of ``size`` rows requires."""
    size = F.col("size")
    return F.transform(
        F.sequence(F.lit(1), forest.trees(size)),
        lambda tree: F.struct(
            F.xxhash64(*group_keys, tree).alias("node"),
            forest.levels(size).alias("levels"),
        ),
    )


def _assign_leaves(
    points: DataFrame, forest: ForestConfig, *extra_columns: str
) -> DataFrame:
    """Return one row per ``point`` and leaf ``node`` reached from its ``cells``, keeping ``extra_columns``."""
    inputs = [F.col("embedding"), F.col("cells")]
    descend = partial(_descend, forest)
    with_leaves = annotate(
        points, "nodes array<long>", descend, inputs, _BLOCK_COMPONENTS
    )
    return with_leaves.select("point", F.explode("nodes").alias("node"), *extra_columns)


def _split_oversized_leaves(
    points: DataFrame,
    leaves: DataFrame,
    cores: DataFrame,
    oversized: DataFrame,
    forest: ForestConfig,
) -> tuple[DataFrame, DataFrame]:
    """Split ``oversized`` leaves into subforests. Return all leaves, materialized, and the sizes of the new ones.

    A subforest replaces its leaf only if it produces fewer tile rows. In a group where most pairs link, every tree
    would repeat nearly all comparisons, so such a leaf is left unsplit.
    """
    parents = materialize(
        oversized.select(
            "node", "size", _count_tile_rows(forest).alias("rows_if_whole")
        )
    )
    members = join_salted(
        leaves, parents.select("node", "size"), "node", ["point"], "inner"
    )
    parent_list = F.collect_list(F.struct(F.col("node").alias("parent"), "size")).alias(
        "places"
    )
    with_parents = points.join(
        materialize(members.groupBy("point").agg(parent_list)), "point"
    )
    with_cells = with_parents.select(
        "point", "embedding", F.inline("places")
    ).withColumn("cells", _build_root_cells(["parent"], forest))
    child_leaves = materialize(_assign_leaves(with_cells, forest, "parent"))
    sizes = _compute_leaf_sizes(child_leaves, cores, "parent")

    costs = sizes.groupBy(F.col("parent").alias("node")).agg(
        F.sum(_count_tile_rows(forest)).alias("rows_if_split")
    )
    to_split = costs.join(parents, "node").filter(
        F.col("rows_if_split") < F.col("rows_if_whole")
    )
    replaced = materialize(
        to_split.select(F.col("node").alias("parent"), F.lit(True).alias("replaced"))
    )
    flagged = join_salted(
        leaves, replaced.withColumnRenamed("parent", "node"), "node", ["point"]
    )
    unchanged = flagged.filter(F.isnull("replaced")).select("point", "node")
    added = join_salted(child_leaves, replaced, "parent", ["point"], "inner").select(
        "point", "node"
    )
    return materialize(unchanged.union(added)), join_salted(
        sizes, replaced, "parent", ["node"], "inner"
    )


def _count_tile_rows(forest: ForestConfig) -> Column:
    """Return the total row count across a leaf's tiles."""
    size, core_size = F.col("size"), F.col("settled")
    other_lanes, core_lanes = (
        F.ceil(row_count / forest.lane_rows) for row_count in (size, core_size)
    )
    return size * (other_lanes + core_lanes) + core_size * other_lanes


def _find_dense_cores(
    points: DataFrame, leaves: DataFrame, forest: ForestConfig
) -> DataFrame:
    """Return the points near the centroid of a set of oversized leaves, each with its ``core`` and ``copies``.

    A dense cluster produces an oversized leaf in every tree. The id of the largest is propagated from point to leaf
    to point, so that the whole cluster shares one centroid.
    """
    sizes = (
        leaves.groupBy("node")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > forest.lane_rows)
    )
    oversized = join_salted(leaves, materialize(sizes), "node", ["point"], "inner")
    with_point_max = oversized.withColumn(
        "largest", F.max(F.struct("size", "node")).over(Window.partitionBy("point"))
    )
    with_leaf_max = with_group_aggregates(
        with_point_max, ["node"], ["point"], passed_on=F.max("largest")
    )
    assignments = materialize(
        with_leaf_max.groupBy("point").agg(F.max("passed_on")["node"].alias("core"))
    )
    members = points.join(assignments, "point")
    members = materialize(
        members.select(
            "point", "core", "copies", _l2_normalise(F.col("embedding")).alias("unit")
        )
    )

    sums = (
        members.select("core", F.posexplode("unit"))
        .groupBy("core", "pos")
        .agg(F.sum("col").alias("total"))
    )
    centroid = _l2_normalise(
        F.sort_array(F.collect_list(F.struct("pos", "total")))["total"]
    )
    with_centroid = join_salted(
        members, sums.groupBy("core").agg(centroid.alias("centre")), "core", ["point"]
    )
    return with_centroid.filter(
        _dot(F.col("unit"), F.col("centre")) >= forest.core_cosine
    ).select("point", "core", "copies")


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def _l2_normalise(vector: Column) -> Column:
    def divide_by_norm(values: Column, norm_fn: Callable[[Column], Column]) -> Column:
        return let(
            values,
            lambda v: let(
                norm_fn(v), lambda norm: F.transform(v, lambda x: F.try_divide(x, norm))
            ),
        )

    scaled = divide_by_norm(
        vector.cast("array<double>"),
        lambda v: F.greatest(F.array_max(v), -F.array_min(v)),
    )
    return divide_by_norm(scaled, lambda v: F.sqrt(_dot(v, v)))


def _compute_leaf_sizes(
    leaves: DataFrame, cores: DataFrame, *extra_columns: str
) -> DataFrame:
    """Materialize each leaf's ``main_core`` and its row counts inside (``settled``) and outside (``size``) it."""
    main_core = F.max(F.when(F.isnotnull("core"), F.struct("count", "core")))
    core_size = F.coalesce(main_core["count"], F.lit(0))
    return materialize(
        leaves.join(cores, "point", "left")
        .groupBy("node", "core", *extra_columns)
        .count()
        .groupBy("node", *extra_columns)
        .agg(
            main_core["core"].alias("main_core"),
            core_size.alias("settled"),
            (F.sum("count") - core_size).alias("size"),
        )
    )


def _descend(
    forest: ForestConfig, vectors: pa.Array, cells: pa.Array
) -> list[pa.Array]:
    """Route each vector from its root cells to the leaves, descending the number of levels each cell specifies."""
    dimensions = vectors.value_lengths().to_numpy()
    projections = np.empty((len(vectors), _DIRECTIONS), np.float32)
    for length in np.unique(dimensions):
        matrix = as_matrix(vectors.filter(dimensions == length))
        directions = np.random.default_rng([forest.seed, length]).standard_normal(
            (length, _DIRECTIONS)
        )
        projections[dimensions == length] = (
            matrix @ directions / np.linalg.norm(matrix, axis=1, keepdims=True)
        )

    row_indices = cells.value_parent_indices().to_numpy()
    nodes, levels = (
        cells.flatten().field(name).to_numpy() for name in ("node", "levels")
    )
    while levels.any():
        margins = projections[row_indices, nodes % _DIRECTIONS]
        branch_masks = [
            levels == 0,
            (levels > 0) & (margins <= forest.spill),
            (levels > 0) & (margins > -forest.spill),
        ]
        branch, source = np.nonzero(branch_masks)
        nodes = np.where(
            branch > 0,
            splitmix64_hash(nodes[source] + branch).view(np.int64),
            nodes[source],
        )
        row_indices = row_indices[source]
        levels = np.maximum(levels[source] - 1, 0)
    order = np.argsort(row_indices, kind="stable")
    return [to_list_array(nodes[order], row_indices[order], len(vectors))]


def _candidates(
    points: DataFrame,
    leaves: DataFrame,
    sizes: DataFrame,
    cores: DataFrame,
    forest: ForestConfig,
) -> DataFrame:
    """Materialize one row per ``point`` and tile with a candidate link, listing the point's candidate ``leaves``.

    Near-duplicates form the same candidate component in most trees, so only the lowest-id leaf needs their vectors.
    """
    sketches = points.join(cores, "point", "left").select(
        "point", "dimensions", "sketch", "blur", "core"
    )
    members = join_salted(leaves, sizes, "node", ["point"]).join(sketches, "point")
    members = members.withColumn(
        "is_settled", F.coalesce(F.col("core") == F.col("main_core"), F.lit(False))
    )
    tiles = replicate_to_tiles(
        members.drop("levels", "main_core"), ["point"], forest.lane_rows
    )
    screened = _apply_per_tile(
        tiles,
        ["dimensions"],
        partial(_screen_tile, forest.min_cosine),
        _CANDIDATES_SCHEMA,
    )

    min_node = F.min("node").over(Window.partitionBy("point", "company"))
    deduplicated = (
        screened.repartition("point")
        .withColumn("lowest", min_node)
        .filter(F.col("node") == F.col("lowest"))
    )
    leaves = F.collect_set("node").over(Window.partitionBy("point"))
    return materialize(
        deduplicated.withColumn("leaves", leaves).drop("company", "lowest")
    )


def _verify_candidates(
    points: DataFrame, candidates: DataFrame, forest: ForestConfig
) -> DataFrame:
    """Return, per tile and linked ``point``, the number of ``links`` counted there and its local component ``root``."""
    tiles = points.select("point", "label", "dimensions", "embedding", "copies").join(
        candidates, "point"
    )
    verify = partial(_verify_tile, forest.min_cosine)
    return _apply_per_tile(
        tiles, ["label", "dimensions"], verify, "point long, links long, root long"
    )


def _apply_per_tile(
    tiles: DataFrame,
    group_keys: list[str],
    func: Callable[[pa.RecordBatch], pa.Table],
    schema: str,
) -> DataFrame:
    def process_tile(tile: pa.Table) -> pa.Table:
        return func(tile.combine_chunks().to_batches()[0].sort_by("point"))

    return tiles.groupBy(*group_keys, "node", *TILE_COLUMNS).applyInArrow(
        process_tile, schema
    )


def _build_comparison_mask(tile: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the row pairs to compare: those between the tile's lanes that do not share a core."""
    lanes = tile["lane"].to_numpy()
    cores = tile["core"].fill_null(0).to_numpy()
    mask = (cores[:, None] != cores) | (cores == 0)
    np.fill_diagonal(mask, False)
    return (
        mask
        if tile["low_lane"][0] == tile["high_lane"][0]
        else mask & (lanes[:, None] != lanes)
    )


def _screen_tile(min_cosine: float, tile: pa.RecordBatch) -> pa.Table:
    """Return the rows with a candidate link, adding ``company``: a hash of the points in their candidate component."""
    is_candidate = candidate_pair_mask(
        tile["sketch"], tile["blur"], min_cosine
    ) & _build_comparison_mask(tile)
    roots = np.arange(len(tile))
    union_links(roots, *np.nonzero(is_candidate))
    component_hashes = np.zeros(len(tile), np.uint64)
    np.add.at(component_hashes, roots, splitmix64_hash(tile["point"].to_numpy() + 1))
    columns = {
        name: tile[name] for name in ("point", "core", "node", "lane", *TILE_COLUMNS)
    }
    return pa.table(
        {**columns, "company": component_hashes[roots].view(np.int64)}
    ).filter(is_candidate.any(axis=1))


def _verify_tile(min_cosine: float, tile: pa.RecordBatch) -> pa.Table:
    is_match = (
        cosine_similarity_matrix(as_matrix(tile["embedding"])) >= min_cosine
    ) & _build_comparison_mask(tile)
    linked = np.flatnonzero(is_match.any(axis=1))
    already_counted = _shares_lower_leaf(
        tile["leaves"].take(linked), below=tile["node"][0].as_py()
    )
    is_match = is_match[np.ix_(linked, linked)]
    tile = tile.take(linked)
    roots = np.arange(len(linked))
    union_links(roots, *np.nonzero(is_match))
    link_counts = (is_match & ~already_counted) @ tile["copies"].to_numpy()
    return pa.table(
        {
            "point": tile["point"],
            "links": link_counts,
            "root": tile["point"].take(roots),
        }
    )


def _shares_lower_leaf(leaves: pa.Array, below: int) -> np.ndarray:
    """Return a mask of the row pairs that also share a leaf with an id less than ``below``.

    Each pair is counted only in its lowest-id leaf, so pairs never need to be emitted and deduplicated.
    """
    row_indices = leaves.value_parent_indices().to_numpy()
    nodes = leaves.flatten().to_numpy()
    row_indices, (lower_ids, columns) = row_indices[nodes < below], np.unique(
        nodes[nodes < below], return_inverse=True
    )
    shared = np.zeros((len(leaves), len(leaves)), bool)
    for start in range(0, len(lower_ids), _LEAVES_PER_BATCH):
        in_batch = (columns >= start) & (columns < start + _LEAVES_PER_BATCH)
        membership = np.zeros(
            (len(leaves), min(_LEAVES_PER_BATCH, len(lower_ids) - start)), np.float32
        )
        membership[row_indices[in_batch], columns[in_batch] - start] = 1
        shared |= membership @ membership.T > 0
    return shared
