"""Texts made up for the tests: odd ones, and random prose with function words."""

from __future__ import annotations

import random
import re

ODD_TEXTS = [
    None, "", " \n\t", "one", "two words", "Two WORDS", "é ü 漢字 🎉", "a b \x1c c", "a b c a b c a b c", "long " * 20_000,
    "line one\nline one\n\nline two\r\nline one", "# $ % <tag> & | *", "\\ \\\\ \\n 'quoted' \"text\"",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def prose(rng: random.Random, words: int = 120) -> str:
    common = "the of and to in is that for it was with".split()
    rare = ["".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(3, 9))) for _ in range(words)]
    return " ".join(rng.choice(common) if rng.random() < 0.35 else word for word in rare)
