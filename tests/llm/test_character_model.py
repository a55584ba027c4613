"""Test the character model against direct frequency counts. All words are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from orderloom.llm.character_model import BOUNDARY_STATE, train_character_model
from tests.llm.support import create_documents_df


def test_large_alphabet_does_not_inflate_unseen_character_probabilities(spark):
    rng = random.Random(0)
    cjk_chars = list(map(chr, range(0x4E00, 0x6000)))
    words = ["".join(rng.sample(cjk_chars, 5)) for _ in range(60_000)]
    model = train_character_model(
        create_documents_df(spark, [(i, " ".join(words[i::50])) for i in range(50)])
    )
    char_counts = Counter("".join(words))
    first_char_counts = Counter(word[0] for word in words)

    def compute_first_char_cost(char: str) -> float:
        probability = (char_counts[char] + 4e-4) / (6 * len(words) + 4)
        for _ in range(3):
            probability = (first_char_counts[char] + 4 * probability) / (len(words) + 4)
        return -math.log(probability)

    chars = [*"abcdefghijklmnopqrstuvwxyz", *cjk_chars[:200]]
    actual = model.cost(
        np.full(len(chars), BOUNDARY_STATE), np.array(list(map(ord, chars)))
    )
    assert actual.tolist() == pytest.approx(list(map(compute_first_char_cost, chars)))
