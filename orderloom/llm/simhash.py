"""SimHash near-duplicate detection with pigeonhole blocking (Manku, Jain and Das Sarma, 2007)."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.blocks import annotate
from orderloom.llm.ragged import lengths_to_parent_indices, concat_ranges, run_starts
from orderloom.llm.tiles import TILE_COLUMNS, replicate_to_tiles, union_links
from orderloom.llm.words import Words, to_utf8_buffer
from orderloom.operators.components import connected_components
from orderloom.operators.joins import join_salted, with_group_aggregates
from orderloom.scratch import materialize

SEED = 42

_TILE_KEY = ["bucket", *TILE_COLUMNS]
_SHINGLES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for SimHash fingerprinting and matching.

    Fingerprints use shingles of ``shingle_words`` words and match if their Hamming distance is at most ``max_distance``.

    The other two settings only affect partitioning. A fingerprint is split into ``max_distance + shared_blocks`` blocks,
    of which matching fingerprints must share ``shared_blocks``. The defaults give 20 blocking keys of about 32 bits, so
    collisions stay rare across billions of fingerprints. Buckets with more than ``lane_rows`` rows are split into tiles.
    """

    shingle_words: int = 3
    max_distance: int = 3
    shared_blocks: int = 3
    lane_rows: int = 512

    def masks(self) -> list[int]:
        """Return a signed 64-bit mask for each combination of ``shared_blocks`` blocks."""
        num_blocks = self.max_distance + self.shared_blocks
        block_masks = [
            sum(1 << bit for bit in range(first_bit, 64, num_blocks))
            for first_bit in range(num_blocks)
        ]
        return [
            (sum(subset) + 2**63) % 2**64 - 2**63
            for subset in combinations(block_masks, self.shared_blocks)
        ]


def simhash_components(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` (a long) and ``component_id`` for each row.

    ``component_id`` is the lowest ``doc_id`` in the connected component. Text is split on whitespace, with A-Z
    lowercased. A fingerprint bit is set if it is set in the XXH64 hash of more than half of the shingles; a tie leaves
    it unset. A text shorter than the shingle size is treated as one shingle.

    Null and empty texts have fingerprint zero and are matched normally. Long texts are not truncated. Duplicate rows
    and ids are preserved. ``component_id`` is null only if every id in the component is null. Other columns are
    ignored, and empty input returns no rows.
    """
    clustered_df = _assign_component_roots(documents.select("doc_id", "text"), config)
    components_df = with_group_aggregates(
        clustered_df, ["root"], ["doc_id"], component_id=F.min("doc_id")
    )
    return components_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per ``simhash_components`` component, preserving all columns.

    The row with the lowest ``doc_id`` is kept, nulls last. Ties are broken by text hash, then by the other columns.
    """
    row_key = F.concat_ws(":", F.xxhash64("text"), "doc_id")
    clustered_df = _assign_component_roots(
        documents.select("doc_id", row_key.alias("row_key"), "text"), config
    )
    canonical_key = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_key"))["row_key"]
    canonical_df = clustered_df.groupBy("root").agg(canonical_key.alias("_row_key"))

    candidates_df = documents.select(
        row_key.alias("_row_key"), F.struct("*").alias("row")
    )
    window = Window.partitionBy("_row_key").orderBy(
        F.col("row").dropFields("text").cast("string")
    )
    ranked_df = candidates_df.join(canonical_df, "_row_key", "left_semi").withColumn(
        "rank", F.row_number().over(window)
    )
    return ranked_df.filter(F.col("rank") == 1).select("row.*")


def _assign_component_roots(documents: DataFrame, config: SimHashConfig) -> DataFrame:
    """Replace ``text`` with its ``fingerprint`` and ``root``, the lowest fingerprint in its connected component."""
    hashed_df = annotate(
        documents,
        "fingerprint long",
        partial(_compute_fingerprints, config.shingle_words),
    )
    hashed_df = materialize(hashed_df.drop("text"))
    roots_df = connected_components(
        _find_edges(hashed_df.select("fingerprint"), config)
    )
    joined_df = join_salted(
        hashed_df,
        roots_df.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        ["doc_id"],
    )
    return joined_df.withColumn("root", F.coalesce("root", "fingerprint"))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    buffer, byte_offsets = to_utf8_buffer(words.strings(), " ")
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    word_indices = concat_ranges(words.offsets[:-1], shingle_counts)
    doc_indices = lengths_to_parent_indices(shingle_counts)
    starts = byte_offsets[word_indices]
    ends = (
        byte_offsets[
            np.minimum(word_indices + shingle_words, words.offsets[doc_indices + 1])
        ]
        - 1
    )

    hashes = np.empty(len(word_indices), np.uint64)
    for batch_start in range(0, len(word_indices), _SHINGLES_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
        bounds = zip(starts[batch_slice].tolist(), ends[batch_slice].tolist())
        hashes[batch_slice] = [
            xxhash.xxh64_intdigest(buffer[start:end], SEED) for start, end in bounds
        ]

    # Per-byte histograms take 8 passes over the hashes, whereas counting each bit would take 64.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    bit_counts = [
        np.bincount(doc_indices * 256 + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return [
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view(np.int64)
        .ravel()
    ]


def _find_edges(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return enough edges to connect all distinct ``fingerprints`` within the Hamming distance threshold.

    The bucket key is a hash of the shared blocks. A key collision only adds candidate pairs to verify.
    """
    keys = F.array(
        *(
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
            for mask in config.masks()
        )
    )
    # Set the partition count explicitly: AQE would size partitions before the explode multiplies the rows.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    distinct_df = fingerprints.distinct().repartition(
        num_partitions, F.xxhash64("fingerprint")
    )
    bucketed_df = distinct_df.select("fingerprint", F.explode(keys).alias("bucket"))
    # Only multi-lane buckets need an exact size, so this join rarely has to shuffle the bucketed rows.
    sizes_df = bucketed_df.groupBy("bucket").agg(F.count("*").alias("size"))
    oversized_df = materialize(sizes_df.filter(F.col("size") > config.lane_rows))
    sized_df = join_salted(bucketed_df, oversized_df, "bucket", ["fingerprint"]).fillna(
        config.lane_rows, ["size"]
    )
    tiles_df = replicate_to_tiles(sized_df, ["fingerprint"], config.lane_rows).drop(
        "lane"
    )
    partitioned_df = tiles_df.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY)
    return partitioned_df.mapInArrow(
        partial(_verify_tiles, config.max_distance), "fingerprint long, root long"
    )


def _verify_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify tiles a batch at a time, since most are tiny. Carry the last tile over in case it spans batches."""
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        starts = run_starts(*(rows[name].to_numpy() for name in _TILE_KEY))
        yield _find_spanning_edges(
            rows["fingerprint"].to_numpy(),
            np.diff(starts, append=len(rows)),
            max_distance,
        )
        carryover = [rows[starts[-1] :]]


def _find_spanning_edges(
    fingerprints: np.ndarray, tile_sizes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Check pairwise Hamming distances within each tile and return at most one edge per fingerprint."""
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    position_in_tile = concat_ranges(0, tile_sizes)
    indices = np.arange(len(fingerprints))
    for lag in range(1, tile_sizes.max()):
        indices = indices[position_in_tile[indices] >= lag]
        differing_bits = (fingerprints[indices] ^ fingerprints[indices - lag]).view(
            np.uint64
        )
        matches = indices[np.bitwise_count(differing_bits) <= max_distance]
        union_links(roots, node_indices[matches], node_indices[matches - lag])
    has_parent = nodes != nodes[roots]
    return pa.record_batch(
        {"fingerprint": nodes[has_parent], "root": nodes[roots[has_parent]]}
    )
