import random

import pytest


@pytest.fixture
def prose():
    """Maker of invented sentences over a small vocabulary, the same for the same seed."""

    def make(seed: int, words: int, vocabulary: int = 400) -> str:
        rng = random.Random(seed)
        return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))

    return make
