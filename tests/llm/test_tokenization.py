"""Test encoding and decoding against the SentencePiece library."""

import os
import random
import struct
from pathlib import Path

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from orderloom.llm import queries
from orderloom.llm.piece_model import PieceModel
from orderloom.llm.tokenization import decode, encode
from tests.llm.support import EDGE_CASE_DOCUMENTS, create_documents_df, table
from tests.support import collect_by_key, collect_rows

WHITESPACE_OPTIONS = {
    "add_dummy_prefix": True,
    "escape_whitespaces": True,
    "remove_extra_whitespaces": True,
}


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"]) / queries.PIECE_MODEL_FILE)
    )


def field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def write_unigram_model(
    path: Path, scores: dict[str, float], rule: str = "identity", more: bytes = b""
) -> Path:
    """Write a synthetic unigram model that has no byte fallback and collapses repeated whitespace."""
    pieces = [
        field(1, piece.encode()) + b"\x15" + struct.pack("<f", score)
        for piece, score in scores.items()
    ]
    entries = b"".join(
        field(1, piece) for piece in [field(1, b"<unk>") + b"\x18\x02", *pieces]
    )
    normalizer = SentencePieceNormalizer(
        rule_name=rule, **WHITESPACE_OPTIONS
    ).serialized_model_proto()
    path.write_bytes(entries + field(2, b"\x18\x01") + normalizer + more)
    return path


def test_bpe_encoding_matches_sentencepiece_and_round_trips(spark, library):
    rng = random.Random(1)
    pieces = [
        library.id_to_piece(token_id).replace("▁", " ")
        for token_id in range(259, library.vocab_size())
    ]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 12))) for _ in range(4000)]
    texts += [
        "".join(rng.choices(alphabet, k=rng.randint(1, 90)))
        for alphabet in (" a", "=-*", "lo", " \n\r;") * 150
    ]
    texts += [char * count for char in " a-.#" for count in range(1, 70)]
    texts += ["<s> </s> <unk> <0x41>", "a▁b", "𠮷\U0010ffff"]
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]

    model = queries.read_piece_model()
    actual = collect_rows(
        decode(
            encode(
                create_documents_df(spark, rows, "token_ids", "decoded_text", "a.b"),
                model,
            ),
            model,
        )
    )
    assert len(actual) == len(rows)
    for row in actual:
        text = row["text"] or ""
        assert row["token_ids"] == library.encode(text), repr(text[:200])
        assert row["decoded_text"] == text.replace("▁", " ")
        assert (row["n_tokens"], row["round_trip"], row["a.b"]) == (
            len(row["token_ids"]),
            "▁" not in text,
            "extra",
        )


@pytest.mark.parametrize("rule", ["identity", "nmt_nfkc_cf"])
def test_unigram_encoding_matches_sentencepiece(spark, tmp_path, rule):
    rng = random.Random(2)
    pieces = {
        rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=size))
        for size in [1, 2, 3, 4] * 12
    }
    pieces |= set("abc▁")
    scores = {piece: -rng.randint(8, 64) / 8 for piece in sorted(pieces)}
    path = write_unigram_model(tmp_path / "unigram.model", scores, rule)
    processor = SentencePieceProcessor(model_file=str(path))
    model = PieceModel.read(path)
    texts = [
        "".join(rng.choices("aaabbbcc  ?é", k=rng.randint(0, 80))) for _ in range(500)
    ] + ["ab" * 200]
    texts += ["ａｂｃ", "ABC\tⓐ\xa0 b\n", "\x01", "a\x00b"]
    assert (processor.encode("ａｂｃ") == processor.encode("abc")) == (
        rule != "identity"
    )
    for row in collect_rows(
        decode(encode(create_documents_df(spark, enumerate(texts)), model), model)
    ):
        assert row["token_ids"] == processor.encode(row["text"])
        assert row["decoded_text"] == processor.decode(row["token_ids"])


def test_decodes_special_and_invalid_token_ids(spark, library):
    hello_ids = library.encode("Hello  there")
    id_sequences = [
        None,
        [],
        [1, *hello_ids, 2],
        [0, *hello_ids],
        [3 + 0xFF, *hello_ids],
        [None, -1, 10**6],
    ]
    input_df = table(spark, "number int, token_ids array<int>", enumerate(id_sequences))
    actual = collect_by_key(
        decode(input_df, queries.read_piece_model()), "number", "decoded_text"
    )
    assert actual == dict(
        enumerate(
            [None, *map(library.decode, id_sequences[1:-1]), library.decode([0, 0, 0])]
        )
    )


def test_rejects_model_with_unsupported_denormalizer(tmp_path):
    with pytest.raises(ValueError, match="a table for decoded text"):
        PieceModel.read(
            write_unigram_model(
                tmp_path / "denormalising.model",
                {"a": -1},
                more=field(5, field(2, b"table")),
            )
        )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    result_df = encode(create_documents_df(spark, rows), queries.read_piece_model())
    assert [row.token_ids for row in result_df.collect()] == [[]] * len(rows)


def test_query_matches_sentencepiece(spark, corpus, library):
    expected = {
        row["doc_id"]: (library.encode(row["text"]), True)
        for row in corpus.rows("documents")
    }
    assert (
        collect_by_key(
            queries.sentencepiece_tokens(spark, corpus),
            "doc_id",
            "token_ids",
            "round_trip",
        )
        == expected
    )
