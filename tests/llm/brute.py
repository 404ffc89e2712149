"""Plain restatements of what the corpus operators compute, for small tables."""

from __future__ import annotations

import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def groups(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    """Shingle count and smallest linked id per id, comparing every pair."""
    sets = {}
    for key, text in rows:
        w = WORD.findall(lower(text))
        sets[key] = {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()
    root = {key: key for key in sets}

    def find(key):
        while root[key] != key:
            key = root[key]
        return key

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {key: (len(sets[key]), find(key)) for key in sets}


def leaks(rows: list, items: list, window: int = 10) -> dict[int, tuple[int, int, list[str]]]:
    """Words, hit words and item ids per document."""
    windows: dict = {}
    for item, text in items:
        w = LETTERS.findall(lower(text))
        n = min(window, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[i : i + n]), set()).add(str(item))
    found = {}
    for key, text in rows:
        w = LETTERS.findall(lower(text))
        hits = [(i, n) for n in {len(x) for x in windows} for i in range(len(w) - n + 1) if tuple(w[i : i + n]) in windows]
        covered = {j for i, n in hits for j in range(i, i + n)}
        found[key] = (len(w), len(covered), sorted({x for i, n in hits for x in windows[tuple(w[i : i + n])]}))
    return found


def faults(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated runs of eight."""
    text = text or ""
    words, seen, repeated = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    inside = {j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)
