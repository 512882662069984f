import random

import pytest


@pytest.fixture
def prose():
    """Makes up texts of random short words from a seeded generator."""

    def write(seed: int, n: int, vocabulary: int = 400) -> list[str]:
        rng = random.Random(seed)
        words = ["".join(rng.choice("abcdeinorst") for _ in range(rng.randint(2, 8))) for _ in range(vocabulary)]
        return [rng.choice(words) for _ in range(n)]

    return write
