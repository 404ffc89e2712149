"""Find license notices in documents by patience alignment with templates.

Words that occur once in both text and template are anchors. The longest run of anchors in
increasing order is kept, and the gaps between them are aligned the same way, where
more words occur once. The share of a template's words that align is its coverage.
"""

from __future__ import annotations

from bisect import bisect_left
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from retigrade.llm.batches import gather
from retigrade.llm.words import PUNCTUATION, split_words

# Notices by which works name their license, keyed by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0",
}

_GNU = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation, "
    "either version {version} of the License, or (at your option) any later version. This {work} is distributed in the hope that it will be useful, but WITHOUT ANY "
    "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."
)

# Headers that licenses recommend for source files.
HEADERS = {
    "AGPL-3.0": _GNU.format(work="program", name="Affero General Public License", version="3"),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at "
    "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
    "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    "GPL-2.0": _GNU.format(work="program", name="General Public License", version="2"),
    "GPL-3.0": _GNU.format(work="program", name="General Public License", version="3"),
    "LGPL-2.1": _GNU.format(work="library", name="Lesser General Public License", version="2.1"),
    "LGPL-3.0": _GNU.format(work="library", name="Lesser General Public License", version="3"),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
}

# Whole license texts, one file per SPDX identifier.
TEXTS = Path(__file__).parent / "license_texts"

COVERAGE = 0.85


def all_notices() -> list[tuple[str, str]]:
    """License and text of every known notice, header and whole license."""
    return [*NOTICES.items(), *HEADERS.items(), *((p.stem, p.read_text(encoding="utf-8")) for p in sorted(TEXTS.glob("*.txt")))]


def patience(text: list, template: list) -> list[tuple[int, int]]:
    """Aligned places (text, template), increasing in both."""
    pairs: list[tuple[int, int]] = []
    waiting = [(0, len(text), 0, len(template))]
    while waiting:
        a0, a1, b0, b1 = waiting.pop()
        while a0 < a1 and b0 < b1 and text[a0] == template[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and text[a1 - 1] == template[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        anchors = _anchors(text, template, a0, a1, b0, b1)
        if anchors:
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            waiting += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(edges, edges[1:]) if p + 1 < r and q + 1 < s]
            pairs += anchors
    return sorted(pairs)


def _anchors(text: list, template: list, a0: int, a1: int, b0: int, b1: int) -> list[tuple[int, int]]:
    """The longest increasing run of words that occur once in both parts."""
    wanted: dict = {}
    for j in range(b0, b1):
        wanted[template[j]] = -1 if template[j] in wanted else j
    places: dict = {}
    for i in range(a0, a1):
        if wanted.get(text[i], -1) >= 0:
            places[text[i]] = -1 if text[i] in places else i
    once = sorted((i, wanted[w]) for w, i in places.items() if i >= 0)
    tops: list[int] = []
    ends: list[int] = []
    back = []
    for k, (_, j) in enumerate(once):
        pile = bisect_left(tops, j)
        back.append(ends[pile - 1] if pile else -1)
        tops[pile : pile + 1], ends[pile : pile + 1] = [j], [k]
    run, k = [], ends[-1] if ends else -1
    while k >= 0:
        run.append(once[k])
        k = back[k]
    return run[::-1]


def scan_licenses(docs: DataFrame, notices: dict[str, str] | None = None, coverage: float = COVERAGE, key: str = "doc_id") -> DataFrame:
    """One row per document and license found: ``key``, ``license``, ``coverage``, and the ``start`` and ``end`` word.

    Of the notices that align on the same words only the one with the most words aligned beyond those it lacks
    stays. The whole text is searched around every place of a template's rarest words. Null and empty texts hold none.
    """
    known = all_notices() if notices is None else list(notices.items())
    names = [name for name, _ in known]
    split = split_words(pa.array([text for _, text in known], pa.string()), PUNCTUATION)
    templates = [split.hashes[a:b].tolist() for a, b in zip(split.first[:-1], split.first[1:])]
    held = np.unique(split.hashes)
    key_type = docs.schema[key].dataType.simpleString()

    def run(batches):
        weights = np.array([np.bincount(np.searchsorted(held, np.array(t, np.uint64)), minlength=len(held)) for t in templates]).reshape(len(templates), -1)
        least = coverage * weights.sum(axis=1)
        for texts, keys in batches:
            words = split_words(texts, PUNCTUATION)
            at = np.minimum(np.searchsorted(held, words.hashes), max(len(held) - 1, 0))
            inside = held[at] == words.hashes if len(held) else np.zeros(len(words.hashes), bool)
            # The template words that a text holds bound its coverage of every template.
            pairs = np.unique(words.row[inside] * max(len(held), 1) + at[inside])
            edges = np.searchsorted(pairs, np.arange(words.n_rows + 1) * max(len(held), 1))
            found = []
            for r in np.flatnonzero(np.diff(edges)).tolist():
                likely = np.flatnonzero(weights[:, pairs[edges[r] : edges[r + 1]] % len(held)].sum(axis=1) >= least).tolist()
                if likely:
                    found += [(r, *f) for f in _find(words.hashes[words.first[r] : words.first[r + 1]], templates, coverage, likely)]
            rows = pa.array([f[0] for f in found], pa.int64())
            columns = [pa.array([f[i] for f in found], kind) for i, kind in ((2, pa.float64()), (3, pa.int64()), (4, pa.int64()))]
            yield pa.record_batch([keys.take(rows), pa.array([names[f[1]] for f in found], pa.string()), *columns], names=[key, "license", "coverage", "start", "end"])

    return gather(docs, "text", run, f"`{key}` {key_type}, license string, coverage double, start long, end long", [key])


def _find(text: np.ndarray, templates: list[list[int]], coverage: float, likely: list[int]) -> list[tuple[int, float, int, int]]:
    """Template, coverage, start and end of the ``likely`` notices in one text, best first, without overlaps."""
    found = []
    for number in likely:
        template = templates[number]
        if not template:
            continue
        places = {w: np.flatnonzero(text == np.uint64(w)) for w in set(template)}
        if sum(len(places[w]) > 0 for w in template) < coverage * len(template):
            continue
        # A covered notice lacks few words, so it holds one of the rarest; each place of those is tried.
        spare = int((1 - coverage) * len(template))
        ordered = sorted(places, key=lambda w: (len(places[w]), template.index(w)))[: spare + 1]
        tried = None
        for place in np.unique(np.concatenate([places[w] - template.index(w) for w in ordered])).tolist():
            # The part searched reaches far enough to cover places close by, which long templates have many of.
            if tried is not None and len(template) > 40 and place - tried < len(template) // 4:
                continue
            tried = place
            start = max(place - len(template) // 2, 0)
            pairs = patience(text[start : place + 2 * len(template)].tolist(), template)
            if len(pairs) >= coverage * len(template):
                found.append((len(pairs) / len(template), len(template), number, start + pairs[0][0], start + pairs[-1][0] + 1))
    kept: list = []
    for share, _, number, start, end in sorted(found, key=lambda f: (round((1 - 2 * f[0]) * f[1]), -f[0], f[3], f[2])):
        if all(end <= k[2] or start >= k[3] for k in kept):
            kept.append((number, share, start, end))
    return kept
