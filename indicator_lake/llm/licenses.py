"""Finding licence notices in documents, on lines of their own and inside longer ones.

A logistic regression over hashed words and word pairs tells the families apart. It is trained on
the notices below, varied, and on ordinary paragraphs of the corpus. Its probabilities are
calibrated on rows that it hasn't seen; where no family is likely enough, the family is unknown.
Comparison with the notices of the family confirms a prediction.

Ordinary words around a notice outvote it. So beside whole lines, the model judges every run of
about a notice's length inside them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicator_lake.llm.words import UNPUNCTUATED, Words, mix, split_words, text_chunks

NONE, UNKNOWN = "none", "unknown"
#: Short notices with which works name their licence, by family; the last ones name none.
NOTICES = {
    "MIT": ("Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", "You may not use this file except in compliance with the Apache License"),
    "GPL": ("This work is licensed under the GNU General Public License, version 3.", "This program is free software: you can redistribute it under the terms of the GNU General Public License"),
    "LGPL": ("Licensed under the GNU Lesser General Public License.", "This library is free software under the terms of the GNU Lesser General Public License"),
    "BSD": ("Distributed under the BSD 3-Clause License.", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "CC-BY-NC": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC-BY-SA": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC0": ("Dedicated to the public domain under CC0 1.0.", "To the extent possible under law, the author has waived all copyright"),
    UNKNOWN: ("All rights reserved.", "See the license file for terms of use.", "Licensed under the terms of the publisher.", "Used with permission of the copyright holder."),
}
FAMILIES = (*NOTICES, NONE)
FEATURES = 1 << 18
TRAINING_DOCUMENTS = 2000
TRAINING_PARAGRAPHS = 2000
TRAINING_CHARS = 300
VARIANTS = 60
EPOCHS = 150
LIKELY = 0.5
CONFIRMING = 0.5
#: Words in a window; every notice fits into one with at most four other words.
WIDTHS = (5, 10, 15, 20)
WORDS_AT_ONCE = 1 << 14
SEED = 7


def paragraphs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of the lines of texts that lie end to end, and the text of each line."""
    cuts = np.union1d(np.flatnonzero(data == ord("\n")) + 1, offsets)
    return cuts, np.searchsorted(offsets, cuts[:-1], side="right") - 1


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word pairs, and the paragraph of each."""
    own = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    h = words.hashes
    pairs = mix(h[:-1] * np.uint64(3) + h[1:])
    same = own[:-1] == own[1:]
    found = np.concatenate([h, pairs[same]]) & np.uint64(FEATURES - 1)
    return found.astype(np.int64), np.concatenate([own, own[:-1][same]])


def _sums(weights: np.ndarray, found: np.ndarray, own: np.ndarray, n: int) -> np.ndarray:
    """Scores of each paragraph for each family: its mean feature weight times its root length."""
    uses = np.sqrt(np.maximum(np.bincount(own, minlength=n), 1))
    return np.column_stack([np.bincount(own, w[found], n) / uses for w in weights.T])


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _words_of(texts: list[str]) -> Words:
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    return split_words(data, np.concatenate([[0], np.cumsum([len(t.encode()) for t in texts])]), UNPUNCTUATED)


class LicenceModel:
    """Weights, bias and temperature fitted to the notices and to ordinary paragraphs."""

    def __init__(self, ordinary: list[str]):
        rng = np.random.default_rng(SEED)
        texts, labels = [], []
        around = " ".join(ordinary).split() or ["text"]
        for label, notices in enumerate(NOTICES.values()):
            for notice in notices:
                for variant in range(VARIANTS // len(notices)):
                    words = notice.split()
                    if variant:  # some words go, some of the surrounding text comes in
                        words = [w for w in words if rng.random() > 0.1]
                        words += list(rng.choice(around, rng.integers(0, 6)))
                    texts.append(" ".join(words))
                    labels.append(label)
        self._notice_pairs = [self._pairs(list(n)) for n in NOTICES.values()]
        for text in ordinary:  # those that hold a notice themselves teach nothing
            own = self._pairs([text])[0]
            if max(self.likeness(own, family) for family in range(len(NOTICES))) < CONFIRMING:
                words, width = text.split(), int(rng.choice(WIDTHS))
                start = int(rng.integers(0, max(len(words) - width, 0) + 1))
                texts += [text, " ".join(words[start : start + width])]
                labels += [len(FAMILIES) - 1] * 2
        order = rng.permutation(len(texts))
        texts, labels = [texts[i] for i in order], np.array(labels)[order]
        kept = len(texts) * 4 // 5
        self.weights, self.bias, self.temperature = np.zeros((FEATURES, len(FAMILIES))), np.zeros(len(FAMILIES)), 1.0
        self._fit(texts[:kept], labels[:kept])
        rest, truth = self._scores(_words_of(texts[kept:])), labels[kept:]
        losses = {t: -np.log(_softmax(rest / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in np.geomspace(0.2, 5, 33)}
        self.temperature = min(losses, key=losses.get)
        self.weights = self.weights.astype(np.float32)

    @staticmethod
    def _pairs(texts: list[str]) -> list[np.ndarray]:
        found, own = features(_words_of(texts))
        return [np.unique(found[own == i]) for i in range(len(texts))]

    def _fit(self, texts: list[str], labels: np.ndarray) -> None:
        found, own = features(_words_of(texts))
        used, found = np.unique(found, return_inverse=True)
        weights, squares = np.zeros((len(used), len(FAMILIES))), np.full((len(used), len(FAMILIES)), 1e-6)
        uses = np.sqrt(np.maximum(np.bincount(own, minlength=len(texts)), 1))
        truth = np.eye(len(FAMILIES))[labels]
        for _ in range(EPOCHS):
            wrong = (_softmax(_sums(weights, found, own, len(texts)) + self.bias) - truth) / len(texts)
            part = wrong / uses[:, None]
            slope = np.column_stack([np.bincount(found, c[own], len(used)) for c in part.T]) + 1e-5 * weights
            squares += slope**2
            weights -= 0.5 * slope / np.sqrt(squares)
            self.bias -= 0.5 * wrong.sum(axis=0)
        self.weights[used] = weights

    def _scores(self, words: Words) -> np.ndarray:
        return _sums(self.weights, *features(words), len(words.first) - 1) + self.bias

    def probabilities(self, words: Words) -> np.ndarray:
        return _softmax(self._scores(words) / self.temperature)

    def likeness(self, own: np.ndarray, family: int) -> float:
        """The largest share of a notice's words and pairs that a paragraph holds."""
        return max(float(np.isin(notice, own).mean()) for notice in self._notice_pairs[family])

    def windows(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, end and chances of all windows within a line that are likely notices."""
        line = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, len(FAMILIES))))]
        for block in range(0, len(line), WORDS_AT_ONCE):
            part = slice(block, block + WORDS_AT_ONCE + WIDTHS[-1] - 1)
            h, own = words.hashes[part], line[part]
            pairs = np.concatenate([h[:1], mix(h[:-1] * np.uint64(3) + h[1:])])
            single, pair = (self.weights[(f & np.uint64(FEATURES - 1)).astype(np.int64)] for f in (h, pairs))
            sums = np.zeros((len(h) + 1, len(FAMILIES)))
            np.cumsum(single + pair, axis=0, out=sums[1:])
            for width in WIDTHS:
                first = np.arange(min(len(h) - width + 1, WORDS_AT_ONCE))
                first = first[own[first] == own[first + width - 1]]
                # the pair of a window's first word with the word before it lies outside
                scores = (sums[first + width] - sums[first] - pair[first]) / np.sqrt(2 * width - 1) + self.bias
                lead = scores[:, :-1].max(axis=1) - scores[:, -1]
                near = lead > -self.temperature * np.log(len(NOTICES))  # below, no notice is likely
                chances = _softmax(scores[near] / self.temperature)
                likely = chances[:, -1] < LIKELY
                first = first[near][likely] + block
                found.append((first, first + width, chances[likely]))
        return tuple(np.concatenate(column) for column in zip(*found))

    def notices(self, words: Words) -> list[tuple[int, str, float, float, bool]]:
        """(line, family, probability, likeness, confirmed) of each family in each line.

        Of overlapping candidates the best one counts. Confirmed families come first, then short
        lines as a whole, then the likeness to a notice.
        """
        chances = self.probabilities(words)
        whole = np.flatnonzero((chances[:, -1] < LIKELY) & (np.diff(words.first) > 0))
        begins, ends, inner = self.windows(words)
        begins, ends = np.concatenate([words.first[whole], begins]), np.concatenate([words.first[whole + 1], ends])
        chances = np.concatenate([chances[whole], inner])
        ranked = []
        for i, (begin, end) in enumerate(zip(begins.tolist(), ends.tolist())):
            family = int(np.argmax(chances[i, :-1]))
            own = words.hashes[begin:end]
            likeness = self.likeness(features(Words(own, np.array([0, len(own)]), own, own))[0], family)
            name = FAMILIES[family] if chances[i, family] >= LIKELY else UNKNOWN
            confirmed = likeness >= CONFIRMING
            named = confirmed and name != UNKNOWN
            own_line = i < len(whole) and end - begin <= WIDTHS[-1] and not named
            line = int(np.searchsorted(words.first, begin, side="right")) - 1
            rank = (named, own_line, likeness, begin - end, chances[i, family])
            ranked.append((rank, begin, end, (line, name, float(chances[i, family]), likeness, confirmed)))
        best, taken = {}, np.zeros(len(words.hashes), dtype=bool)
        for _, begin, end, notice in sorted(ranked, reverse=True):
            if not taken[begin:end].any():
                taken[begin:end] = True
                best.setdefault(notice[:2], notice)
        return sorted(best.values())

def licence_notices(docs: DataFrame) -> DataFrame:
    """The licence notices of every document, one row for each family in each paragraph.

    Returns doc_id, paragraph (its number from 0), family, probability, likeness (the share of a
    known notice that it holds) and confirmed. A paragraph is a line, and a notice may stand anywhere
    in it; of several of one family the best is returned. Ordinary paragraphs for the training come
    from TRAINING_DOCUMENTS documents chosen by a hash; every paragraph of every document is
    classified. Null and empty texts have no notices.
    """
    sample = (
        docs.where("text is not null")
        .select("doc_id", "text")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(TRAINING_DOCUMENTS)
        .select(F.explode(F.slice(F.split("text", "\n"), 1, 20)).alias("line"))
        .where("trim(line) <> ''")
        .orderBy(F.xxhash64("line"), "line")
        .limit(TRAINING_PARAGRAPHS)
        .select(F.substring("line", 1, TRAINING_CHARS).alias("line"))
        .toPandas()
    )
    model = docs.sparkSession.sparkContext.broadcast(LicenceModel(sample["line"].tolist()))

    def find(batches):
        model_ = model.value
        for batch in batches:
            rows = []
            for start, data, offsets in text_chunks(batch["text"]):
                cuts, text = paragraphs(data, offsets)
                words = split_words(data, cuts, UNPUNCTUATED)
                if not len(words.hashes):
                    continue
                number = np.arange(len(text)) - np.searchsorted(text, text)
                rows += [(start + text[i], number[i], *notice) for i, *notice in model_.notices(words)]
            found = pd.DataFrame(rows, columns=["row", *names[1:]])
            ids = batch["doc_id"].take(pa.array(found.pop("row"), pa.int64()))
            kinds = (pa.int64(), pa.string(), pa.float64(), pa.float64(), pa.bool_())
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(found[c], t) for c, t in zip(found, kinds))], names)

    schema = (
        T.StructType([docs.schema["doc_id"]])
        .add("paragraph", T.LongType())
        .add("family", T.StringType())
        .add("probability", T.DoubleType())
        .add("likeness", T.DoubleType())
        .add("confirmed", T.BooleanType())
    )
    names = schema.fieldNames()
    return docs.select("doc_id", "text").mapInArrow(find, schema)
