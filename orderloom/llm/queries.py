"""Queries that run each operator with its production settings on the full tables in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.blocks import set_default_arrow_batch_size
from orderloom.llm.decontamination import find_benchmark_passages
from orderloom.llm.embeddings import embedding_components
from orderloom.llm.licence_texts import UNKNOWN
from orderloom.llm.licences import (
    scan_licences,
    build_default_training_set,
    train_licence_model,
)
from orderloom.llm.piece_model import PieceModel
from orderloom.llm.pii import find_personal_data, train_pii_model
from orderloom.llm.pii_examples import generate_synthetic_examples
from orderloom.llm.quality import score_quality, train_quality_model
from orderloom.llm.simhash import simhash_components
from orderloom.llm.substrings import remove_repeated_passages
from orderloom.llm.tokenization import encode
from orderloom.llm.toxicity import score_toxicity, train_toxicity_model
from orderloom.llm.warc import read_warc, resolve_revisits, write_warc
from orderloom.scratch import get_scratch_root
from orderloom.sources.files import TemporaryFolder, table_path
from orderloom.sources.tables import repartition_for_parsing

MIN_QUALITY = 0.7
MIN_TOXICITY = 0.5
PIECE_MODEL_FILE = "piece_bpe_32k.model"

# Matches any whitespace run other than a single space.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def prepare_documents(documents: DataFrame) -> DataFrame:
    """Repartition newly read documents to use every core, and set an Arrow batch size suited to long texts."""
    set_default_arrow_batch_size(documents.sparkSession)
    return repartition_for_parsing(documents, "doc_id")


def read_piece_model(model_dir: str | None = None) -> PieceModel:
    """Load the production tokenizer model from ``model_dir``, defaulting to ``TOKENIZER_DIR``."""
    return PieceModel.read(
        Path(model_dir or os.environ["TOKENIZER_DIR"]) / PIECE_MODEL_FILE
    )


def quality_held_out() -> Column:
    return _assign_fold(4) == 2


def toxicity_held_out() -> Column:
    return _assign_fold(5) == 0


def read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str, held_out: Column
) -> DataFrame:
    """Return ``doc_id`` and ``label`` for the training split, excluding rows held out for evaluation."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(label_column).alias("label"))
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _to_predictions(
    scored: DataFrame, score_column: str, threshold: float, held_out: Column
) -> DataFrame:
    predicted = (F.col(score_column) >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col(score_column).alias("score"),
        predicted,
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_documents(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC to shared scratch storage, then read them back and resolve revisit records."""
    temp_dir = TemporaryFolder(spark, get_scratch_root(spark))
    write_warc(read_corpus_table(spark, data_dir, "pages"), temp_dir.location)
    return resolve_revisits(read_warc(spark, temp_dir.location)).drop("url", "file")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence families, candidate and confirmed notice counts, and top notice probability."""
    model = train_licence_model(
        *build_default_training_set(read_corpus_table(spark, data_dir, "documents"))
    )
    return scan_licences(_read_texts(spark, data_dir), model).select(
        "doc_id",
        F.when(F.size("licences") > 0, F.array_join("licences", ","))
        .otherwise(UNKNOWN)
        .alias("licences"),
        F.size("notices").cast("long").alias("n_notices"),
        F.size(F.filter("notices", lambda notice: notice["confirmed"]))
        .cast("long")
        .alias("n_confirmed"),
        F.array_max("notices.probability").alias("probability"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicated 35-grams, and hash the remaining words."""
    normalized_text = F.trim(F.regexp_replace("clean_text", _IRREGULAR_SPACE, " "))
    return remove_repeated_passages(_read_texts(spark, data_dir), window=35).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's base PII spans, plus all its spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("pii_spans", lambda span: span.base)
    return find_personal_data(
        _read_texts(spark, data_dir),
        train_pii_model(generate_synthetic_examples(spark)),
    ).select(
        "doc_id",
        *map(count_base_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label links (cosine threshold 0.93) and its near-duplicate cluster's first vector."""
    return embedding_components(read_corpus_table(spark, data_dir, "embeddings"))


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the first document in its near-duplicate cluster."""
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return simhash_components(_read_texts(spark, data_dir)).withColumn(
        "fingerprint", fingerprint
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% ``held_out`` split."""
    documents = _read_texts(spark, data_dir)
    model = train_toxicity_model(
        documents, read_training_labels(spark, data_dir, "toxic", toxicity_held_out())
    )
    return _to_predictions(
        score_toxicity(documents, model), "toxicity", MIN_TOXICITY, toxicity_held_out()
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the 25% ``held_out`` split."""
    documents = _read_texts(spark, data_dir)
    model = train_quality_model(
        documents, read_training_labels(spark, data_dir, "quality", quality_held_out())
    )
    return _to_predictions(
        score_quality(documents, model), "quality", MIN_QUALITY, quality_held_out()
    )


def sentencepiece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    return encode(_read_texts(spark, data_dir), read_piece_model()).drop("text")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with the benchmark, and hash the matched item ids."""
    matches = find_benchmark_passages(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
