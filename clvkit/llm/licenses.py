"""Licence notices in texts: proposed by a trained classifier, confirmed by templates.

Logistic regression on hashed words and word pairs tells notices of each licence
family from other text.  It proposes families for overlapping windows of every
text.  Templates of those families then find the words of the notice.  In the end
the classifier judges these words with their neighbours, and its calibrated
unknown class rejects what only sounds like a notice ("not licensed under ...").
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvkit.llm.hashing import byte_codes, hash_windows, hash_words, mix

#: Standard notices, titles and identifiers of each licence family.
TEMPLATES = {
    "apache-2.0": ("Licensed under the Apache License, Version 2.0", "Apache License Version 2.0",
                   "SPDX-License-Identifier: Apache-2.0",
                   "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    "mit": ("Released under the MIT License", "Licensed under the MIT License", "The MIT License", "MIT License",
            "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    "gpl-3.0": ("licensed under the GNU General Public License, version 3", "SPDX-License-Identifier: GPL-3.0",
                "under the terms of the GNU General Public License as published by the Free Software Foundation, "
                "either version 3 of the License"),
    "gpl-2.0": ("licensed under the GNU General Public License, version 2", "SPDX-License-Identifier: GPL-2.0",
                "under the terms of the GNU General Public License as published by the Free Software Foundation, "
                "either version 2 of the License"),
    "lgpl": ("licensed under the GNU Lesser General Public License", "SPDX-License-Identifier: LGPL-2.1",
             "SPDX-License-Identifier: LGPL-3.0",
             "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, "
             "either version 2.1 of the License",
             "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, "
             "either version 3 of the License"),
    "agpl-3.0": ("licensed under the GNU Affero General Public License", "SPDX-License-Identifier: AGPL-3.0",
                 "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, "
                 "either version 3 of the License"),
    "bsd": ("Licensed under the BSD 3-Clause License", "Licensed under the BSD 2-Clause License", "BSD 3-Clause License",
            "BSD 2-Clause License", "SPDX-License-Identifier: BSD-3-Clause", "SPDX-License-Identifier: BSD-2-Clause",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    "isc": ("Licensed under the ISC License", "ISC License", "SPDX-License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    "mpl-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                "Mozilla Public License Version 2.0", "SPDX-License-Identifier: MPL-2.0"),
    "epl-2.0": ("made available under the terms of the Eclipse Public License 2.0", "Eclipse Public License v 2.0",
                "SPDX-License-Identifier: EPL-2.0"),
    "unlicense": ("This is free and unencumbered software released into the public domain", "SPDX-License-Identifier: Unlicense"),
    "cc-by": ("Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    "cc-by-sa": ("Licensed under CC BY-SA 4.0",
                 "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0",
                 "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "cc-by-nd": ("Licensed under CC BY-ND 4.0",
                 "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    "cc0": ("dedicated to the public domain under CC0 1.0", "Licensed under CC0 1.0 Universal", "SPDX-License-Identifier: CC0-1.0"),
    "proprietary": ("All rights reserved",),
}
FAMILIES = ("unknown", *TEMPLATES)
#: Ordinary sentences with words of licence notices.
ORDINARY = (
    "She renewed her driving license last week", "The version of the story he told was not the same",
    "All students reserved a seat", "Permission to enter the building is given at the desk",
    "The public can use the general entrance", "Copies of the work are kept in the library", "under the terms of the deal",
    "All rights reserved for members of the club", "all rights reserved for guests", "all rights reserved for her children",
    "all rights reserved for the owner of the house", "all rights reserved for the two teams", "all rights reserved to the king",
)
#: Words that turn a notice into its opposite, put before notices to teach the unknown class.
DENIALS = ("not", "This is not", "never", "It was never", "They were never", "The files are not", "no longer")
BUCKET_BITS = 14
WINDOW = 32
#: Words in the smaller windows, which keep short notices apart from the text around them.
SHORT_WINDOW = 8
#: Words on either side that are judged with a notice.
CONTEXT = 3
#: Least probability at which a window's family is compared with templates, and at which a notice is reported.
PROPOSE, REPORT = 0.1, 0.5
#: Documents whose paragraphs teach the unknown class, and paragraphs taken from them.
SAMPLE_DOCUMENTS = 300
SAMPLE_PARAGRAPHS = 3000
MATCH = 0.7
_CODES = byte_codes(fold_case=True, alphanumeric=True)


def paragraphs(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, the line of each word, and the first word of each paragraph.

    Lines without words stand between paragraphs.
    """
    data = text.encode("utf-8", "replace")
    words = hash_words(data, _CODES)
    line = np.searchsorted(np.flatnonzero(np.frombuffer(data, np.uint8) == 10), words.starts)
    return words.hashes, line, np.flatnonzero(np.diff(line, prepend=-2) > 1)


def buckets(words: np.ndarray) -> np.ndarray:
    """Feature numbers of each word: the word itself, and with the next word."""
    pairs = mix(words * np.uint64(3) + np.append(words[1:], np.uint64(0)))
    return np.stack([words, pairs], axis=1) >> np.uint64(64 - BUCKET_BITS)


def _pairs(words: np.ndarray) -> np.ndarray:
    return np.unique(hash_windows(words, 2))


_TEMPLATE_PAIRS = {
    family: [_pairs(hash_words(t.encode(), _CODES).hashes) for t in texts] for family, texts in TEMPLATES.items()
}
#: Pairs of words in a row in each template, repeated ones included.
_TEMPLATE_SIZES = {family: [len(hash_words(t.encode(), _CODES).hashes) - 1 for t in texts] for family, texts in TEMPLATES.items()}
#: The templates that hold each word pair.
_OWNERS: dict[int, list[tuple[str, int]]] = {}
for _family, _templates in _TEMPLATE_PAIRS.items():
    for _number, _known in enumerate(_templates):
        for _pair in _known.tolist():
            _OWNERS.setdefault(_pair, []).append((_family, _number))
_FILTER_BITS = 20
_FILTER = np.zeros(1 << _FILTER_BITS, bool)
_FILTER[np.array(list(_OWNERS), np.uint64) >> np.uint64(64 - _FILTER_BITS)] = True


def template_match(words: np.ndarray, family: str) -> float:
    """Largest share of a template's word pairs that the words hold."""
    own = _pairs(words)
    return max(float(np.isin(pairs, own).mean()) for pairs in _TEMPLATE_PAIRS[family])


class Passage(NamedTuple):
    """Word pairs of a template found close together."""

    loose: bool
    missing: float
    size: int
    start: int
    family: str
    template: int
    places: frozenset[int]


def _passages(at: list[int], pair: list[int], need: float, span: int, length: int) -> Iterator[list[int]]:
    """Disjoint groups of places that hold ``need`` different pairs within ``span`` words."""
    last: dict[int, int] = {}  # latest place of each pair, in order of place
    k = begin = 0
    while k < len(at):
        last.pop(pair[k], None)
        last[pair[k]] = at[k]
        while at[k] - last[next(iter(last))] >= span:
            del last[next(iter(last))]
        k += 1
        if len(last) >= need:
            start = last[next(iter(last))]
            while k < len(at) and at[k] < start + length:
                k += 1
            yield [p for p in at[begin:k] if p >= start]
            begin = k
            last.clear()


def matches(places: list[int], pairs: list[int]) -> list[tuple[int, int, str, float]]:
    """(first word, end, family, template match) of each notice, given a paragraph's template pairs.

    Similar templates share word pairs.  The best matches are taken first, and a
    family counts only where it explains a pair that no other family explains.
    """
    held: dict[tuple[str, int], list[tuple[int, int]]] = {}
    for hit in zip(places, pairs):
        for owner in _OWNERS.get(hit[1], ()):
            held.setdefault(owner, []).append(hit)
    found = []
    for (family, number), hits in held.items():
        kinds, length = len(_TEMPLATE_PAIRS[family][number]), _TEMPLATE_SIZES[family][number]
        kind_at = dict(hits)
        for span in (length, WINDOW):  # as it stands in the template first, then with other words between
            if len({pair for _, pair in hits}) < MATCH * kinds:
                break
            used: set[int] = set()
            for own in _passages([p for p, _ in hits], [pair for _, pair in hits], MATCH * kinds, span, length):
                missing = 1 - len({kind_at[p] for p in own}) / kinds
                found.append(Passage(span > length, missing, own[-1] + 2 - own[0], own[0], family, number, frozenset(own)))
                used.update(own)
            hits = [hit for hit in hits if hit[0] not in used]
    taken: dict[int, set[str]] = {}
    kept = []
    for passage in sorted(found, key=lambda p: p[:6]):
        if any(not taken.get(p, set()) - {passage.family} for p in passage.places):
            kept.append(passage)
            for p in passage.places:
                taken.setdefault(p, set()).add(passage.family)
    notices: list[list] = []
    latest: dict[str, tuple[list, set[int]]] = {}
    for passage in sorted(kept, key=lambda p: p.start):
        end, match = passage.start + passage.size, 1 - passage.missing
        notice, templates = latest.get(passage.family, (None, set()))
        if notice and passage.template not in templates and passage.start <= notice[1] + WINDOW // 2:  # another part of the same notice
            notice[1], notice[3] = max(notice[1], end), max(notice[3], match)
            templates.add(passage.template)
        else:
            notices.append([passage.start, end, passage.family, match])
            latest[passage.family] = notices[-1], {passage.template}
    return [tuple(n) for n in notices]


def _vector(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, uses = np.unique(buckets(words), return_counts=True)
    return found.astype(np.int64), uses / np.sqrt(2 * len(words))


def _words(text: str) -> np.ndarray:
    return hash_words(text.encode(), _CODES).hashes


def _examples(ordinary: list[np.ndarray]) -> list[tuple[int, np.ndarray]]:
    """Labelled paragraphs: notices whole, shortened and inside other words; denied notices; and ordinary ones."""
    draw = np.random.default_rng(0)

    def within(words: np.ndarray, most: int) -> np.ndarray:
        around = ordinary[draw.integers(len(ordinary))] if ordinary else words[:0]
        around = around[: draw.integers(0, max(most - len(words), 0) + 1)]
        before = draw.integers(0, len(around) + 1)
        return np.concatenate([around[:before], words, around[before:]])

    rows = [(0, words) for words in ordinary]
    rows += [(0, within(_words(t), most)) for t in ORDINARY for most in (0, 0, SHORT_WINDOW, WINDOW, WINDOW)]
    for label, family in enumerate(FAMILIES[1:], 1):
        for text in TEMPLATES[family]:
            words = _words(text)
            rows += [(label, words)] * 5
            for k in range(20):
                kept = words[draw.random(len(words)) < 0.9] if len(words) > SHORT_WINDOW else words
                rows.append((label, within(kept, (WINDOW, len(kept) + 2 * CONTEXT)[k % 2])))
            if text.split()[0].lower() in ("licensed", "released", "under", "made", "dedicated"):
                rows += [(0, within(_words(f"{denial} {text}"), len(words) + 2 * CONTEXT)) for denial in DENIALS for _ in range(4)]
    return rows


def calibrate(margins: np.ndarray, notice: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins over the unknown class into probabilities.

    A one-variable logistic regression, solved by Newton's steps on softened labels.
    """
    goal = np.where(notice, 1 - 1 / (notice.sum() + 2), 1 / ((~notice).sum() + 2))
    design, found = np.stack([margins, np.ones(len(margins))], axis=1), np.array([1.0, 0.0])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(design @ found, -30, 30)))
        curve = design.T @ (design * (chance * (1 - chance))[:, None]) + 1e-3 * np.eye(2)
        found = found - np.linalg.solve(curve, design.T @ (chance - goal) + 1e-3 * (found - [1.0, 0.0]))
    return float(found[0]), float(found[1])


def train(docs: DataFrame) -> dict:
    """Fit the classifier on the templates and a bounded sample of the documents' paragraphs."""
    drawn = docs.where("text is not null").select("text", F.xxhash64("doc_id", F.lit("licences")).alias("_draw"))
    # Numbers are ranked first, so that each partition sends the driver a few numbers and not texts.
    last = drawn.select("_draw").orderBy("_draw").limit(SAMPLE_DOCUMENTS).agg(F.max("_draw")).first()[0]
    sample = drawn.where(F.col("_draw") <= F.lit(last)).limit(SAMPLE_DOCUMENTS).toPandas().sort_values(["_draw", "text"])["text"]
    ordinary = []
    for text in sample:
        words, _, first = paragraphs(text)
        for paragraph in np.split(words, first[1:]):
            for start in range(0, len(paragraph), WINDOW):
                own = paragraph[start : start + WINDOW]
                if max(template_match(own, family) for family in TEMPLATES) < MATCH / 2:
                    ordinary.append(own)
    ordinary = ordinary[:: 1 + len(ordinary) // SAMPLE_PARAGRAPHS]
    examples = _examples(ordinary)
    rows = []
    for label, words in (example for k, example in enumerate(examples) if k % 5):
        found, values = _vector(words)
        rows.append((float(label), Vectors.sparse(1 << BUCKET_BITS, found.tolist(), values.tolist())))
    frame = docs.sparkSession.createDataFrame(rows, ["label", "features"]).coalesce(1).persist()
    fitted = LogisticRegression(regParam=1e-4, maxIter=60, standardization=False, family="multinomial").fit(frame)
    frame.unpersist()
    weights, bias = fitted.coefficientMatrix.toArray().T, fitted.interceptVector.toArray()
    # Only the lead of each family over the unknown class matters from here on.
    model = {"weights": (weights[:, 1:] - weights[:, :1]).astype(np.float32), "bias": bias[1:] - bias[0], "scale": (1.0, 0.0)}
    kept_out = examples[::5]
    leads = [_leads(words, model) for _, words in kept_out]
    margins = np.array([lead[label - 1] if label else lead.max() for (label, _), lead in zip(kept_out, leads)])
    model["scale"] = calibrate(margins, np.array([label > 0 for label, _ in kept_out]))
    return model


def _leads(words: np.ndarray, model: dict) -> np.ndarray:
    found, values = _vector(words)
    return values @ model["weights"][found] + model["bias"]


def _chances(leads: np.ndarray, model: dict) -> np.ndarray:
    slope, offset = model["scale"]
    return 1 / (1 + np.exp(-np.clip(slope * leads + offset, -30, 30)))


def probabilities(words: np.ndarray, model: dict) -> np.ndarray:
    """Calibrated probability of each family, against the unknown class, for a few words."""
    return _chances(_leads(words, model), model)


def proposals(words: np.ndarray, model: dict) -> np.ndarray:
    """Whether each family may have a notice in each quarter of a short window, a row per quarter.

    Windows of both sizes overlap by half.  A quarter takes the proposals of all
    windows that hold it.
    """
    step = SHORT_WINDOW // 4
    count = -(-len(words) // step)
    sums = np.zeros((count + 1, len(FAMILIES) - 1))
    for first in range(0, count, 1 << 14):  # bounded memory for texts of any length
        part = words[first * step : ((first + (1 << 14)) * step) + 1]  # one more word, for the last pair
        number = buckets(part)[: (1 << 14) * step].astype(np.int64)
        scores = model["weights"][number[:, 0]] + model["weights"][number[:, 1]]
        scores = np.concatenate([scores, np.zeros((-len(scores) % step, scores.shape[1]), np.float32)])
        sums[first + 1 : first + 1 + len(scores) // step] = scores.reshape(-1, step, scores.shape[1]).sum(axis=1)
    np.cumsum(sums, axis=0, out=sums)
    marked = np.zeros((count, len(FAMILIES) - 1), bool)
    for width in (SHORT_WINDOW // step, WINDOW // step):
        starts = np.arange(0, max(count - width // 2, 1), width // 2)
        ends = np.minimum(starts + width, count)
        size = np.minimum(ends * step, len(words)) - starts * step
        leads = (sums[ends] - sums[starts]) / np.sqrt(2 * size)[:, None] + model["bias"]
        for window, family in np.argwhere(_chances(leads, model) >= PROPOSE):
            marked[starts[window] : ends[window], family] = True
    return marked


def find_notices(text: str | None, model: dict) -> list[tuple[int, str, float, float]]:
    """(line, family, probability, template match) of each notice in a text."""
    words, line, first = paragraphs(text or "")
    if len(words) < 2:
        return []
    marked = proposals(words, model)
    if not marked.any():
        return []
    step = SHORT_WINDOW // 4
    pairs = hash_windows(words, 2)
    hits = np.flatnonzero(_FILTER[pairs >> np.uint64(64 - _FILTER_BITS)])
    hits = hits[~np.isin(hits + 1, first)]  # no pair reaches into the next paragraph
    cuts = np.searchsorted(hits, first[1:])
    found = []
    for own in np.split(hits, cuts[np.diff(cuts, prepend=0) > 0]):
        if not len(own) or not marked[own // step].any():
            continue
        paragraph = np.searchsorted(first, own[0], side="right")
        low, high = first[paragraph - 1], first[paragraph] if paragraph < len(first) else len(words)
        for start, end, family, match in matches(own.tolist(), pairs[own].tolist()):
            number = FAMILIES.index(family) - 1
            if marked[start // step : (end - 1) // step + 1, number].any():
                chance = probabilities(words[max(start - CONTEXT, low) : min(end + CONTEXT, high)], model)[number]
                if chance >= REPORT:
                    found.append((int(line[start]), family, float(chance), match))
    return found


def scan_licences(docs: DataFrame, model: dict | None = None) -> DataFrame:
    """One row per notice: ``doc_id``, ``line`` (from 0), ``licence``, ``probability``, ``template_match``.

    Texts that are null, empty or without a notice have no row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model or train(docs))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(d, *n) for d, t in zip(batch["doc_id"], batch["text"]) for n in find_notices(t, shared.value)]
            yield pd.DataFrame(rows, columns=["doc_id", "line", "licence", "probability", "template_match"])

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, line int, licence string, probability double, template_match double"
    )
