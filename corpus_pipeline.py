"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, PII redaction and tokenization.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages but the last preserve
the input columns, even if an operator produces a column with the same name.

No stage truncates long texts, nulls outside ``text`` do not affect filtering, and empty input produces empty output.
Duplicate rows are treated identically, and only the deduplication stage removes them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from orderloom.llm import queries
from orderloom.llm.decontamination import find_benchmark_passages
from orderloom.llm.pii import find_personal_data, train_pii_model
from orderloom.llm.pii_examples import generate_synthetic_examples
from orderloom.llm.quality import score_quality, train_quality_model
from orderloom.llm.simhash import SimHashConfig, drop_near_duplicates
from orderloom.llm.tokenization import encode
from orderloom.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null, empty or blank text."""
    model = train_quality_model(
        docs,
        queries.read_training_labels(
            spark, sf_dir, "quality", queries.quality_held_out()
        ),
    )
    return (
        score_quality(_pack_rows(docs), model)
        .filter(F.col("quality") >= queries.MIN_QUALITY)
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row per group: the lowest ``doc_id``, with nulls last."""
    return drop_near_duplicates(
        queries.prepare_documents(docs), SimHashConfig(shingle_words=3, max_distance=3)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark passage, as they may also contain the answer. Null texts are kept."""
    annotated = find_benchmark_passages(
        _pack_rows(docs), queries.read_corpus_table(spark, sf_dir, "benchmark")
    )
    return annotated.filter(F.col("n_hit") == 0).select("row.*")


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with ``[KIND]`` placeholders and update ``n_chars`` if numeric. Rows without PII are unchanged."""
    annotated = find_personal_data(
        _pack_rows(docs), train_pii_model(generate_synthetic_examples(spark))
    )
    redacted = F.col("row").withField("text", F.col("redacted_text"))
    if "n_chars" in docs.columns and isinstance(
        docs.schema["n_chars"].dataType, NumericType
    ):
        redacted = redacted.withField(
            "n_chars", F.length("redacted_text").cast(docs.schema["n_chars"].dataType)
        )
    rows = annotated.select(
        F.when(F.size("pii_spans") > 0, redacted).otherwise(F.col("row")).alias("row")
    )
    return rows.select(F.inline(F.array("row")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite ``token_ids``, ``n_tokens`` and ``round_trip``. Null text produces no tokens."""
    return encode(queries.prepare_documents(docs), queries.read_piece_model())


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to the cluster's shared directory."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and pack all columns into a ``row`` struct to avoid name collisions with operator output."""
    return queries.prepare_documents(docs).select("text", F.struct("*").alias("row"))
