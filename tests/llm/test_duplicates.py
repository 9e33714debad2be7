"""Exact and near duplicates, and connected components, against plain versions."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from indicator_lake.llm.components import connected_components
from indicator_lake.llm.exact_dedup import exact_duplicates
from indicator_lake.llm.exchange import decode, encode
from indicator_lake.llm.jaccard_join import near_duplicates


def test_codes_round_trip():
    rng = np.random.default_rng(0)
    for n in (1, 2, 1000):
        values = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64))
        assert (decode(encode(values, 0), len(values), 0) == values).all()


def test_exact_duplicates(docs, no_docs, odd_texts):
    texts = {i: t or "" for i, t in odd_texts}
    got = {r.doc_id: r for r in exact_duplicates(docs).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        equal = [j for j, t in texts.items() if t == text]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(equal), len(equal), i == max(equal))
        assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_duplicates(no_docs).count() == 0


def test_near_duplicates(docs, no_docs, odd_texts):
    sets = {}
    for i, text in odd_texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    for i, own in sets.items():
        linked = [j for j, s in sets.items() if 100 * len(own & s) >= 80 * len(own | s) and own]
        assert got[i].n_shingles == len(own)
        assert got[i].component_id == min([i, *linked])
    assert near_duplicates(no_docs).count() == 0


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(50, 40), (40, 45), (60, 60), (None, 3), (50, 40)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 1 for i in range(1, 31)} | {40: 40, 45: 40, 50: 40}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
