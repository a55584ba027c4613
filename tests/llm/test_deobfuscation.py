"""Test deobfuscation of very long tokens and words without letters. The insults and obfuscations are synthetic."""

import random

import pyarrow as pa
import pytest

from orderloom.llm import deobfuscation
from orderloom.llm.character_model import train_character_model
from orderloom.llm.deobfuscation import deobfuscate
from tests.llm.support import create_documents_df, generate_text


@pytest.fixture(scope="module")
def spelling(spark):
    return train_character_model(
        create_documents_df(
            spark, [(i, f"{generate_text(60, i)} worthless ass") for i in range(100)]
        )
    )


def test_rejoins_spaced_out_word_at_any_offset_in_long_token(spelling):
    texts = [" ".join("#" * offset + "worthless") for offset in range(30, 110)]
    assert all(
        text.endswith("# worthless")
        for text in deobfuscate(spelling, pa.array(texts)).to_pylist()
    )


def test_chunked_decoding_of_long_tokens_matches_single_pass(spelling, monkeypatch):
    rng = random.Random(0)
    texts = [
        rng.choice(" .-").join(
            generate_text(90, seed).replace(" ", "").replace("e", "3")
        )
        for seed in range(20)
    ]
    texts = pa.array(
        [*texts, "wor" + "t" * 900 + "hless", "ass" + "!" * 900 + "w0rthless"]
    )
    chunked_result = deobfuscate(spelling, texts).to_pylist()
    assert chunked_result[-2:] == ["worthless", "ass" + "!" * 900 + "worthless"]
    monkeypatch.setattr(deobfuscation, "_LEG_CHARACTERS", 10_000)
    assert deobfuscate(spelling, texts).to_pylist() == chunked_result


def test_decodes_words_without_letters_and_preserves_numbers(spelling):
    assert (
        deobfuscate(spelling, pa.array(["@$$", "4$$", "@55", "@ $ $"])).to_pylist()
        == ["ass"] * 4
    )
    unobfuscated = [
        "455",
        "$455",
        "45$",
        "$4.55-$5",
        "+4 (55) 455",
        "455!!",
        "45%",
        "4+55",
        "$$$",
        "!!!",
        "|---+---|",
        "@",
    ]
    assert deobfuscate(spelling, pa.array(unobfuscated)).to_pylist() == unobfuscated
