"""Licence notices in documents, found by a trained paragraph classifier.

Word n-grams of a paragraph are hashed into sparse features of a logistic
regression with one class for each licence family and one for everything else.
Blank lines end a paragraph, other line breaks do not.  Paragraphs are read in
overlapping windows and line by line, so that a notice inside them stands out.
The chance of a family must pass a threshold calibrated on ordinary text, and
one of the family's known notices must have most of its words in the window,
in order.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from .common import map_texts, read_parquet_table
from .decontamination import common_words, words_of

#: Short notices by which works state their licence, by family.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the Apache License",
    ],
    "BSD": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License",
    ],
    "LGPL": ["Licensed under the GNU Lesser General Public License, version 2.1."],
    "AGPL": ["Licensed under the GNU Affero General Public License, version 3."],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC BY": ["Licensed under CC BY 4.0.", "Licensed under a Creative Commons Attribution 4.0 International License."],
    "CC BY-SA": ["Licensed under CC BY-SA 4.0.", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 License."],
    "CC BY-NC": ["Licensed under CC BY-NC 4.0.", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 License."],
    "CC BY-ND": ["Licensed under CC BY-ND 4.0.", "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 License."],
    "Public domain": ["This work is dedicated to the public domain.", "Released under CC0 1.0 Universal."],
    "Proprietary": ["All rights reserved.", "No part of this work may be reproduced without written permission"],
}
FAMILIES = [*NOTICES]
BLANK_LINES = re.compile(r"\n\s*\n")
#: Words in a window, and from one window's start to the next; what they overlap is longer than any notice.
WINDOW = 40
STEP = 20
FEATURES = 1 << 16
#: Most documents whose paragraphs teach the classifier what is no licence.
ORDINARY_DOCUMENTS = 400
VARIANTS = 40
FALSE_ALARMS = 0.002
CONFIRMED = 0.75


def features(words: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed single words and word pairs of all paragraphs, and where each paragraph starts."""
    number = defaultdict(count().__next__)
    lengths = np.array([len(w) + 1 for w in words], np.int64)
    at = np.fromiter((number[x] for row in words for x in (*row, "")), np.int64, int(lengths.sum()))
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in number), np.uint64, len(number))[at]
    pairs = hashes * np.uint64(0x9E3779B97F4A7C15) + np.append(hashes[1:], hashes[:1])
    both = np.stack([hashes, pairs ^ pairs >> np.uint64(29)], axis=1) % np.uint64(FEATURES)
    return both.astype(np.int64), np.cumsum(lengths) - lengths


class LicenceModel:
    """Softmax regression over the mean feature weights of a paragraph; the last class is unknown."""

    def __init__(self):
        self.weights = np.zeros((FEATURES, len(FAMILIES) + 1), np.float32)
        self.bias = np.zeros(len(FAMILIES) + 1, np.float32)
        self.threshold = 0.5

    def chances(self, words: list[list[str]]) -> np.ndarray:
        if not words:
            return np.empty((0, len(self.bias)))
        found, starts = features(words)
        used = self.weights[found[:, 0]] + self.weights[found[:, 1]]
        sums = np.add.reduceat(used, starts, axis=0)
        lengths = np.diff(np.append(starts, len(found)))
        score = sums / np.sqrt(lengths)[:, None] + self.bias
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True)

    def train(self, words: list[list[str]], labels: np.ndarray, epochs: int = 30, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        squares = np.full_like(self.weights, 1e-3)
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(words)), max(1, len(words) // 64)):
                chosen = [words[i] for i in rows]
                found, starts = features(chosen)
                error = self.chances(chosen)
                error[np.arange(len(rows)), labels[rows]] -= 1
                self.bias -= 0.05 * error.mean(axis=0)
                lengths = np.diff(np.append(starts, len(found)))
                change = np.repeat(error / np.sqrt(lengths)[:, None] / len(rows), lengths, axis=0)
                touched, at = np.unique(found, return_inverse=True)
                total = np.zeros((len(touched), change.shape[1]))
                for column in at.reshape(found.shape).T:
                    np.add.at(total, column, change)
                squares[touched] += total**2
                self.weights[touched] -= 0.3 * total / np.sqrt(squares[touched])


def closest_notice(family: str, words: list[str]) -> tuple[float, str]:
    """The family's notice with the largest part of its words in the paragraph, in order."""
    known = [(words_of(notice), notice) for notice in NOTICES[family]]
    return max((common_words(own, words) / len(own), notice) for own, notice in known)


def place_of(notice: str, words: list[str]) -> tuple[int, int]:
    """The shortest start and end in ``words`` that keep all words shared with the notice."""
    own = words_of(notice)
    shared, end = common_words(own, words), len(words)
    while common_words(own, words[: end - 1]) == shared and end:
        end -= 1
    start = 0
    while common_words(own, words[start + 1 : end]) == shared and start < end:
        start += 1
    return start, end


def windows_of(text: str) -> list[tuple[int, int, list[str]]]:
    """Paragraph, first word and words of every window of a text, and of every line shorter than a window.

    A notice of few words that has a line of its own is plainest there.
    """
    found = []
    for i, paragraph in enumerate(BLANK_LINES.split(text)):
        lines = [own for own in map(words_of, paragraph.split("\n")) if own]
        words, first = [w for own in lines for w in own], 0
        for own in lines if len(lines) > 1 else []:
            if len(own) < WINDOW:
                found.append((i, first, own))
            first += len(own)
        starts = range(0, max(1, len(words) - WINDOW + STEP), STEP)
        found += [(i, start, words[start : start + WINDOW]) for start in starts if words]
    return found


def fit(ordinary: list[list[str]], seed: int = 5) -> LicenceModel:
    """Train on variants of the known notices and on windows of ordinary text, a fifth of which calibrates the threshold."""
    rng = np.random.default_rng(seed)
    plain = [w for w in ordinary if max(closest_notice(f, w)[0] for f in FAMILIES) < CONFIRMED]
    aside, plain = plain[::5], [w for i, w in enumerate(plain) if i % 5]
    filler = [x for w in plain for x in w] or ["text"]
    words, labels = list(plain), [len(FAMILIES)] * len(plain)
    for label, family in enumerate(FAMILIES):
        for notice in NOTICES[family]:
            own = words_of(notice)
            for _ in range(VARIANTS):
                kept = [w for w in own if rng.random() > 0.05]
                start = int(rng.integers(len(filler)))
                around = filler[start : start + int(rng.integers(0, WINDOW - len(own) + 1))]
                cut = int(rng.integers(len(around) + 1)) if around else 0
                words.append(around[:cut] + kept + around[cut:])
                labels.append(label)
    model = LicenceModel()
    model.train(words, np.array(labels), seed=seed)
    if aside:
        chances = np.sort(model.chances(aside)[:, :-1].max(axis=1))
        model.threshold = float(np.clip(chances[int((1 - FALSE_ALARMS) * (len(chances) - 1))], 0.3, 0.9))
    return model


def ordinary_windows(df: DataFrame, id_column: str, text: str) -> list[list[str]]:
    """Windows of a bounded sample of documents, always the same ones; ids are chosen before any text is read."""
    order = F.xxhash64(id_column), F.col(id_column)
    chosen = df.select(id_column).where(F.col(id_column).isNotNull()).distinct().orderBy(*order).limit(ORDINARY_DOCUMENTS)
    texts = df.join(F.broadcast(chosen), id_column, "left_semi").groupBy(id_column).agg(F.max(F.col(text).cast("string")).alias("text"))
    return [words for row in texts.orderBy(*order).collect() for _, _, words in windows_of(row["text"] or "")]


def notices_in(model: LicenceModel, windows: list[tuple[int, int, int, list[str]]]) -> list[tuple[int, dict]]:
    """Confirmed notices of windows given as text number, paragraph, first word and words.

    What lies before and after a notice is searched again, as one window can hold several.
    """
    found = []
    while windows:
        chances = model.chances([w[3] for w in windows])
        best, rest = chances[:, :-1].argmax(axis=1), []
        for k in np.flatnonzero(chances[np.arange(len(best)), best] >= model.threshold):
            text, paragraph, first, words = windows[k]
            family = FAMILIES[best[k]]
            similarity, notice = closest_notice(family, words)
            if similarity >= CONFIRMED:
                start, end = place_of(notice, words)
                place = {"paragraph": paragraph, "first_word": first + start, "end_word": first + end}
                found.append((text, {**place, "family": family, "chance": float(chances[k, best[k]]), "notice": notice, "similarity": similarity}))
                rest += [(text, paragraph, first, words[:start]), (text, paragraph, first + end, words[end:])]
        windows = [w for w in rest if w[3]]
    return found


def best_apart(notices: list[dict]) -> list[dict]:
    """Notices of one text in order of place; of those that overlap, the one most like its template."""
    kept: dict = {}
    for own in sorted(notices, key=lambda n: (-n["similarity"], n["first_word"] - n["end_word"], -n["chance"], n["first_word"])):
        others = kept.setdefault(own["paragraph"], [])
        if all(own["end_word"] <= o["first_word"] or o["end_word"] <= own["first_word"] for o in others):
            others.append(own)
    return sorted((n for own in kept.values() for n in own), key=lambda n: (n["paragraph"], n["first_word"]))


def licence_notices(df: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence notices in texts, one row each.

    Returns the id, ``paragraph`` (from 0), ``first_word`` and ``end_word`` in
    it, ``family``, ``chance``, ``notice`` (the closest known one) and
    ``similarity``.  Null and empty texts and empty tables have none.  Repeated
    rows and notices are all returned.  A licence of no known family stays
    unknown and gives no row.
    """
    model = fit(ordinary_windows(df, id_column, text))
    shape = "array<struct<paragraph:int,first_word:int,end_word:int,family:string,chance:double,notice:string,similarity:double>>"
    found = T.DataType.fromDDL(shape)
    kind = to_arrow_type(found)

    def scan(texts: list[str]) -> list:
        rows: list[list] = [[] for _ in texts]
        for i, notice in notices_in(model, [(i, *w) for i, whole in enumerate(texts) for w in windows_of(whole)]):
            rows[i].append(notice)
        return [pa.array(map(best_apart, rows), kind)]

    notices = map_texts(df, lambda: scan, [T.StructField("notices", found)], text, keep=[id_column])
    return notices.select(id_column, F.inline("notices"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """All licence notices in the documents, with their family."""
    return licence_notices(read_parquet_table(spark, root, "documents"))
