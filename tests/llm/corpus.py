"""Small made-up corpora for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string"


def sentence(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice(["ba", "do", "ki", "lu", "me", "sa", "é"]) for _ in range(draw.randint(1, 4))) for _ in range(n)]


def documents() -> list[tuple]:
    """Distinct texts, exact and altered copies in groups, and odd rows: null, empty, blank, tiny, very long."""
    texts: list[str | None] = [" ".join(sentence(i, 30 + 7 * i)) for i in range(12)]
    base = sentence(99, 120)
    for i in range(10):
        altered = list(base)
        for j in range(i // 3):
            altered[(i * 17 + j * 41) % 120] = f"x{i}"
        texts.append(" ".join(altered))
    texts += [texts[0], texts[0].upper().replace("É", "é"), None, "", " \t\n", "one", "One", "two words", " ".join(sentence(7, 20_000)), "same " * 300]
    return [(i, t, ["en", None, "fr"][i % 3], [None, "a", "b", "c"][i % 4]) for i, t in enumerate(texts)]
