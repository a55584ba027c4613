"""Detect benchmark contamination in training text, using one FM-index per corpus shard."""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.blocks import BLOCK_BYTES, annotate, sanitize_text
from orderloom.llm.expressions import rename_conflicting_columns
from orderloom.llm.fm_index import FmIndex
from orderloom.llm.ragged import (
    to_list_array,
    distinct_pairs,
    lengths_to_parent_indices,
    concat_ranges,
)
from orderloom.llm.words import NOT_ALPHANUMERIC, SPANS_TYPE, Words, dictionary_encode
from orderloom.operators.joins import SALT_COLUMN, join_salted
from orderloom.scratch import materialize

_FINDINGS_SCHEMA = f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, clean_text string, item_ids array<string>"
_SO_FAR, _DIGEST = "_found_so_far", "_text_digest"
_ACCUMULATED_COLUMN_TYPES = {"hit_spans": SPANS_TYPE, "item_ids": "array<string>"}

_END_OF_TEXT, _FIRST_WORD = 1, 2


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = BLOCK_BYTES,
    benchmark_bytes: int = 4 << 20,
) -> DataFrame:
    """Flag the spans of ``documents.text`` that match a window of any ``benchmark`` item (``item_id``, ``text``).

    Words are runs of digits, case-insensitive ASCII letters and non-ASCII characters. A window is ``window``
    consecutive words of an item, or the whole item if shorter. Adds ``n_words``, ``n_hit``, ``hit_spans`` (merged
    word positions, end exclusive), ``clean_text`` (the text without those spans) and ``item_ids`` (sorted as strings).

    Each task indexes its own partition in shards of ``shard_bytes``. The benchmark is sent to the tasks in chunks
    of about ``benchmark_bytes``, each requiring one pass over the corpus. With multiple passes, only the hits are
    materialised in between, and they are joined back to the documents for the final pass.

    Null and empty texts have no words in either input. A text larger than a shard is indexed without splitting. Rows
    are processed independently, regardless of their other columns; existing columns with the output names are
    replaced. Duplicate item ids are listed once, and items with a null id still match but are not listed. An empty
    benchmark produces no hits.
    """
    empty_hits = F.struct(
        *(
            F.array().cast(dtype).alias(name)
            for name, dtype in _ACCUMULATED_COLUMN_TYPES.items()
        )
    )

    def search_chunk(df: DataFrame, items: DataFrame) -> DataFrame:
        search = partial(_search_shard, _Phrases.of(items.toArrow(), window))
        prior_hits = F.coalesce(_SO_FAR, empty_hits)
        result_df = annotate(
            df,
            _FINDINGS_SCHEMA,
            search,
            [sanitize_text(), prior_hits["hit_spans"]],
            shard_bytes,
        )
        return result_df.withColumn(
            "item_ids", F.array_sort(F.array_union("item_ids", prior_hits["item_ids"]))
        ).drop(_SO_FAR)

    *earlier_chunks, last_chunk = _partition_benchmark(benchmark, benchmark_bytes)
    documents, original_names = rename_conflicting_columns(
        documents, _SO_FAR, _DIGEST, SALT_COLUMN
    )
    initial_df = documents.withColumn(_SO_FAR, empty_hits)
    hit_dfs = [
        _materialize_hits(search_chunk(initial_df, items)) for items in earlier_chunks
    ]
    return search_chunk(
        _join_hits(documents, hit_dfs) if hit_dfs else initial_df, last_chunk
    ).withColumnsRenamed(original_names)


def _materialize_hits(result_df: DataFrame) -> DataFrame:
    """Materialise the deduplicated hits of matching texts, keyed by text digest."""
    hits_df = result_df.filter(F.col("n_hit") > 0).select(
        F.sha2(sanitize_text(), 256).alias(_DIGEST), *_ACCUMULATED_COLUMN_TYPES
    )
    return materialize(hits_df.distinct())


def _join_hits(documents: DataFrame, hit_dfs: list[DataFrame]) -> DataFrame:
    merged_hits = F.struct(
        *(
            F.flatten(F.collect_list(name)).alias(name)
            for name in _ACCUMULATED_COLUMN_TYPES
        )
    )
    merged_df = materialize(
        reduce(DataFrame.union, hit_dfs)
        .groupBy(_DIGEST)
        .agg(merged_hits.alias(_SO_FAR))
    )
    keyed_df = documents.drop(_SO_FAR).withColumn(_DIGEST, F.sha2(sanitize_text(), 256))
    return join_salted(
        keyed_df, merged_df, _DIGEST, [F.struct(keyed_df["*"]).cast("string")]
    ).drop(_DIGEST)


def _partition_benchmark(benchmark: DataFrame, chunk_bytes: int) -> list[DataFrame]:
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    n_chunks = total_bytes // chunk_bytes + 1
    return [
        items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_chunks)) == i)
        for i in range(n_chunks)
    ]


def _encode_words(texts: pa.Array) -> tuple[Words, np.ndarray, pa.Array]:
    words = Words.of(texts, NOT_ALPHANUMERIC)
    return words, *dictionary_encode(pc.ascii_lower(words.strings()))


@dataclass(frozen=True)
class _Phrases:
    """A benchmark's distinct windows, stored as rows of ``vocabulary`` indices padded with -1."""

    vocabulary: pa.Array
    windows: np.ndarray
    items_of_window: pa.Array
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Phrases":
        words, word_ids, vocabulary = _encode_words(items["text"].combine_chunks())
        window_counts = np.maximum(words.counts - window + 1, words.counts > 0)
        starts = concat_ranges(words.offsets[:-1], window_counts)
        item_idx = lengths_to_parent_indices(window_counts)
        remaining_words = words.offsets[item_idx + 1] - starts
        columns = [
            np.where(i < remaining_words, word_ids.take(starts + i, mode="clip"), -1)
            for i in range(window)
        ]
        windows, window_idx = np.unique(
            np.column_stack(columns), axis=0, return_inverse=True
        )
        window_idx, item_idx = distinct_pairs(window_idx.ravel(), item_idx)
        return cls(
            vocabulary,
            windows,
            to_list_array(item_idx, window_idx, len(windows)),
            items["item_id"].combine_chunks(),
        )


def _search_shard(phrases: _Phrases, texts: pa.Array, earlier_spans: pa.Array) -> tuple:
    words, word_ids, vocabulary = _encode_words(texts)
    symbols = np.insert(word_ids + _FIRST_WORD, words.offsets[1:], _END_OF_TEXT)

    # Words missing from the shard's vocabulary map to -1, and the padding in short windows maps to 0.
    word_to_symbol = (
        pc.add(pc.index_in(phrases.vocabulary, vocabulary), _FIRST_WORD)
        .fill_null(-1)
        .to_numpy()
    )
    patterns = np.append(word_to_symbol, 0).astype(np.int32)[phrases.windows]
    candidates = np.flatnonzero((patterns >= 0).all(axis=1))
    match_idx, positions = FmIndex(symbols).find(patterns[candidates])
    text_idx = np.searchsorted(np.flatnonzero(symbols == _END_OF_TEXT), positions)

    span_starts, span_ends = (
        bound.to_numpy() for bound in earlier_spans.flatten().flatten()
    )
    earlier_starts = (
        words.offsets[earlier_spans.value_parent_indices().to_numpy()] + span_starts
    )
    starts = np.concatenate([positions - text_idx, earlier_starts])
    lengths = np.concatenate(
        [
            np.count_nonzero(patterns[candidates], axis=1)[match_idx],
            span_ends - span_starts,
        ]
    )
    return (
        words.counts,
        *words.cut(starts, lengths),
        _collect_item_ids_by_text(phrases, text_idx, candidates[match_idx], len(texts)),
    )


def _collect_item_ids_by_text(
    phrases: _Phrases, text_idx: np.ndarray, window_idx: np.ndarray, texts: int
) -> pa.Array:
    text_idx, window_idx = distinct_pairs(text_idx, window_idx)
    items = phrases.items_of_window.take(window_idx)
    text_idx, items = distinct_pairs(
        text_idx[items.value_parent_indices().to_numpy()], items.flatten().to_numpy()
    )
    item_ids = phrases.item_ids.take(items)
    return to_list_array(
        item_ids.drop_null(),
        text_idx[item_ids.is_valid().to_numpy(zero_copy_only=False)],
        texts,
    )
