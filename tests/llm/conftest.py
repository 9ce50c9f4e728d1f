from __future__ import annotations

import random

import pytest

SYLLABLES = {"aa": ["ka", "mo", "ti", "ra", "no", "shi"], "bb": ["str", "ung", "eck", "ich", "auf", "ver"],
             "cc": ["ção", "lhe", "não", "ões", "mui", "qui"]}


class Prose:
    """Invented sentences in three made-up languages."""

    def __init__(self, seed: int):
        self.rng = random.Random(seed)

    def words(self, lang: str, n: int) -> list[str]:
        return ["".join(self.rng.choices(SYLLABLES[lang], k=self.rng.randint(1, 4))) for _ in range(n)]

    def text(self, lang: str, n: int) -> str:
        words = self.words(lang, n)
        return ". ".join(" ".join(words[i:i + 9]).capitalize() for i in range(0, n, 9)) + "."


@pytest.fixture
def prose() -> Prose:
    return Prose(1)
