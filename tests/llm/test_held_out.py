"""Test the quality and toxicity classifiers on the sample corpus for held-out accuracy and label leakage."""

import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderloom.llm import queries
from orderloom.sources.files import table_path
from tests.support import collect_by_key

CLASSIFIERS = pytest.mark.parametrize(
    "query, label, folds, held_out_fold, threshold",
    [
        (queries.quality_scores, "quality", 4, 2, 0.7),
        (queries.toxicity_scores, "toxic", 5, 0, 0.5),
    ],
)


def assign_fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


@CLASSIFIERS
def test_held_out_accuracy_and_per_class_recall(
    spark, data_folder, query, label, folds, held_out_fold, threshold
):
    data = data_folder("sf0.1")
    predictions = collect_by_key(query(spark, data), "doc_id")
    assert len(predictions) == pq.read_metadata(table_path(data, "documents")).num_rows
    for doc_id, row in predictions.items():
        assert (row["held_out"], row["predicted"]) == (
            assign_fold(doc_id, folds) == held_out_fold,
            row["score"] >= threshold,
        )

    held_out = [
        row for row in data.rows("labels") if predictions[row["doc_id"]]["held_out"]
    ]
    confusion_matrix = Counter(
        (row[label], predictions[row["doc_id"]]["predicted"]) for row in held_out
    )
    assert confusion_matrix[0, 0] + confusion_matrix[1, 1] >= 0.97 * len(held_out)
    assert all(
        confusion_matrix[value, value]
        >= 0.85 * (confusion_matrix[value, 0] + confusion_matrix[value, 1])
        for value in (0, 1)
    )


@CLASSIFIERS
def test_held_out_labels_and_extra_columns_do_not_affect_scores(
    spark, data_folder, tmp_path, query, label, folds, held_out_fold, threshold
):
    data = data_folder("sf0.001")
    flipped_labels = [
        row | {label: row[label] ^ (assign_fold(row["doc_id"], folds) == held_out_fold)}
        for row in data.rows("labels")
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), table_path(tmp_path, "labels"))
    projected_documents = pq.read_table(
        table_path(data, "documents"), columns=["doc_id", "text"]
    )
    pq.write_table(projected_documents, table_path(tmp_path, "documents"))
    before, after = (
        collect_by_key(query(spark, str(data_dir)), "doc_id", "score")
        for data_dir in (data, tmp_path)
    )
    assert after == pytest.approx(before)
