"""Invented words for the tests of the text operators."""

import random


def prose(seed: int, n_words: int) -> str:
    """Made-up words, different for every seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(rng.randint(2, 8))) for _ in range(n_words))
