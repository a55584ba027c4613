"""Tests for text deobfuscation and toxicity scoring. The insults and their obfuscations are synthetic."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm.character_model import BOUNDARY_STATE, BOUNDARY, advance_states
from orderloom.llm.deobfuscation import viterbi_decode, build_lattice, deobfuscate
from orderloom.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    table,
)
from tests.support import collect_by_key, collect_rows

LABEL_SCHEMA = "doc_id long, label int"
INSULTS = ["idiot", "loser", "stupid", "worthless"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "!diot": "idiot",
    "I D I O T": "idiot",
    "1 d 1 0 t.": "idiot.",
    "l.o.s.e.r": "loser",
    "lo$3r": "loser",
    "1oser!": "loser!",
    "stuuuuupiiid": "stupid",
    "s-t-u-p-1-d": "stupid",
    "stu.pid": "stupid",
    "w0rthle$$": "worthless",
    "worthlesssss": "worthless",
    "l0000ser": "loser",
}


@pytest.fixture(scope="module")
def model(spark):
    phrases = [
        INSULTS[doc_id // 5 % 4] if doc_id % 5 == 0 else "good book"
        for doc_id in range(400)
    ]
    rows = [
        (
            doc_id,
            f"{generate_text(20, doc_id)} {phrase} {generate_text(9, 900 + doc_id)}",
        )
        for doc_id, phrase in enumerate(phrases)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)] + [
        (1, 1),
        (None, 1),
        (2, None),
        (-1, 1),
    ]
    return train_toxicity_model(
        create_documents_df(spark, rows + EDGE_CASE_DOCUMENTS, "label", "cues"),
        table(spark, LABEL_SCHEMA, labels),
    )


def test_deobfuscate_restores_words_and_preserves_plain_text(model):
    restored = deobfuscate(
        model.spelling,
        pa.array([f"good {obfuscated} book" for obfuscated in OBFUSCATIONS]),
    )
    assert restored.to_pylist() == [
        f"good {word} book" for word in OBFUSCATIONS.values()
    ]
    plain_texts = ["", "good  book,\n2024: 100 + 35 = 135!!", generate_text(40, 3)]
    assert deobfuscate(model.spelling, pa.array(plain_texts)).to_pylist() == plain_texts


@pytest.mark.parametrize("token", ["1d10t ", "g00d!! ", "b o 0 k ", "x11|1 "])
def test_viterbi_finds_minimum_cost_path(model, token):
    is_path_end = np.arange(len(token)) == len(token) - 1
    symbols, costs = build_lattice(
        np.array(list(map(ord, token)), np.int32), is_path_end
    )

    def compute_path_cost(arcs) -> float:
        total, state = 0.0, np.array([BOUNDARY_STATE])
        for position, arc in enumerate(arcs):
            total = total + costs[position, arc]
            symbol = symbols[position, [arc]]
            if symbol >= 0 and (symbol != BOUNDARY or state != BOUNDARY_STATE):
                total = total + model.spelling.cost(state, symbol)[0]
                state = advance_states(state, symbol)
        return total

    min_cost = min(
        map(
            compute_path_cost,
            product(*(np.flatnonzero(np.isfinite(row)) for row in costs)),
        )
    )
    assert compute_path_cost(
        viterbi_decode(model.spelling, symbols, costs, is_path_end)
    ) == pytest.approx(min_cost)


def test_obfuscated_and_plain_insults_score_as_toxic(spark, model):
    phrases = [*OBFUSCATIONS, *INSULTS, "g00d b o o k", "good"]
    rows = [
        (doc_id, f"{generate_text(12, 5000)} book {phrase} good")
        for doc_id, phrase in enumerate(phrases)
    ]
    scores = collect_by_key(
        score_toxicity(create_documents_df(spark, rows), model), "doc_id", "toxicity"
    )
    assert [
        phrase for doc_id, phrase in enumerate(phrases) if scores[doc_id] < 0.5
    ] == phrases[-2:]


def test_toxicity_increases_with_term_frequency(spark):
    def build_text(seed: int, repeats: int) -> str:
        return " trash ".join(
            generate_text(24 // (repeats + 1), 10 * seed + part)
            for part in range(repeats + 1)
        )

    rows = [
        (doc_id, build_text(doc_id, {0: 5, 1: 1}.get(doc_id % 8, 0)))
        for doc_id in range(480)
    ]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(480)]
    model = train_toxicity_model(
        create_documents_df(spark, rows), table(spark, LABEL_SCHEMA, labels)
    )
    holdout_df = create_documents_df(
        spark, [(repeats, build_text(1000, repeats)) for repeats in (0, 1, 5)]
    )
    scores = collect_by_key(score_toxicity(holdout_df, model), "doc_id", "toxicity")
    assert scores[0] < scores[1] < 0.5 < scores[5]


def test_rare_insult_keeps_weight_when_matrix_is_too_large_to_collect(spark):
    texts = ["you idiot"] * 40 + ["you oaf"] * 6 + ["you friend"] * 150
    documents_df = create_documents_df(spark, list(enumerate(texts)))
    labels_df = table(
        spark,
        LABEL_SCHEMA,
        [(doc_id, int(doc_id < 46)) for doc_id in range(len(texts))],
    )
    distributed_model = train_toxicity_model(documents_df, labels_df, max_entries=100)
    local_model = train_toxicity_model(documents_df, labels_df)
    scores = collect_by_key(
        score_toxicity(documents_df, distributed_model), "doc_id", "toxicity"
    )
    assert scores[46] < 0.5 < scores[45]
    assert scores == pytest.approx(
        collect_by_key(score_toxicity(documents_df, local_model), "doc_id", "toxicity"),
        abs=1e-4,
    )


def test_scores_edge_case_documents(spark, model):
    rows = [*EDGE_CASE_DOCUMENTS, (1, "a b 1 " * 30_000), (2, "\n  good")]
    actual = collect_rows(
        score_toxicity(create_documents_df(spark, rows, "toxicity", "a.b"), model)
    )
    assert len(actual) == len(rows) and list(actual[0]) == [
        "doc_id",
        "text",
        "a.b",
        "toxicity",
        "restored_text",
    ]
    assert len({(row["text"], row["toxicity"]) for row in actual}) == len(
        {text for _, text in rows}
    )
    assert all(0 < row["toxicity"] < 0.5 for row in actual)


def test_detects_insults_at_end_of_long_text(spark, model):
    [row] = score_toxicity(
        create_documents_df(spark, [(1, f"{generate_text(80_000, 1)} 1d10t l0ser")]),
        model,
    ).collect()
    assert row.toxicity > 0.5


def test_untrained_model_scores_nothing_as_toxic(spark):
    untrained_model = train_toxicity_model(
        create_documents_df(spark, []), table(spark, LABEL_SCHEMA, [])
    )
    assert (
        score_toxicity(create_documents_df(spark, []), untrained_model).collect() == []
    )
    assert all(
        row.toxicity < 0.5
        for row in score_toxicity(
            create_documents_df(spark, [(1, "idiot")]), untrained_model
        ).collect()
    )
