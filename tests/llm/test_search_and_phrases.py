"""Ranked search and phrase mining against plain versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from indicator_lake.llm import lexical_search, phrases
from tests.llm.conftest import prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranking(docs, items, top):
    held = [(i, Counter(terms(t))) for i, t in docs]
    n, total = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    out = {}
    for item, text in items:
        scores = []
        for i, uses in held:
            m, score = 50 + 50 * sum(uses.values()) * n // total, 0
            for term in set(terms(text)) & uses.keys():
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in c for _, c in held) + 1)))
                score += weight * (1000000000 * uses[term] // (1000 * uses[term] + 20 * m))
            if score > 0:
                scores.append((-score, i))
        out |= {(item, rank): (i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1)}
    return out


def test_search_ranks_like_a_full_comparison(spark, odd_texts, no_docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "LEAF_DOCS", 4)
    monkeypatch.setattr(lexical_search, "TREE_DOCS", 60)
    rng = random.Random(3)
    words = [prose(i, 1) for i in range(60)] + ["É1", "日本", "A-b"]
    docs = [(i, t) for i, t in odd_texts if len(t or "") < 9000]
    docs += [(i, " ".join(rng.choices(words, weights=range(1, 64), k=rng.randint(1, 40)))) for i in range(100, 300)]
    docs += [(i + 1000, t) for i, t in docs[20:60]]  # ties
    items = [(i, " ".join(rng.sample(words, 9))) for i in range(8)] + [(8, None), (9, "unheard-of"), (10, docs[-1][1])]
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score long").repartition(3)
    queries = spark.createDataFrame(items, "item_id long, text string")
    for blocks in (1000, 4):
        monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", blocks)
        got = {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in lexical_search.ranked_documents(table, queries, 20).collect()}
        assert got == ranking(docs, items, 20)
    assert lexical_search.ranked_documents(no_docs, queries).count() == 0
    assert lexical_search.ranked_documents(table, queries.limit(0)).count() == 0


def test_repeated_rows_and_rows_without_an_id(spark):
    docs = spark.createDataFrame([(None, "ash elm"), (2, "ash elm"), (2, "ash elm"), (3, "oak")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "ash"), (1, "elm"), (None, "oak")], "item_id long, text string")
    got = sorted(lexical_search.ranked_documents(docs, items).select("item_id", "rank", "doc_id").collect(), key=str)
    assert [tuple(r) for r in got] == [(1, 1, 2), (1, 2, 2), (1, 3, None), (None, 1, 3)]


def strongest(docs, least, shown):
    uses, sizes = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            uses.update((lang, tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = {p: a for p, a in uses.items() if a >= least and len(p[1]) > 1}
    out = set()
    for lang in sizes:
        rows = []
        for (own, p), a in found.items():
            longer = (b for (o, q), b in found.items() if o == own and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if own == lang and all(100 * b < 100 * a for b in longer):
                cuts = [(uses[lang, p[:k]], uses[lang, p[k:]]) for k in range(1, len(p))]
                score, _, left, right = min((1000 * a * sizes[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        out |= {(lang, n, p.decode(), -a, l, r, sizes[lang], -s) for n, (s, a, p, l, r) in enumerate(sorted(rows)[:shown], 1)}
    return out


def test_phrases_equal_a_full_count(spark, odd_texts, no_docs, monkeypatch):
    rng = random.Random(5)
    words = ["a", "B", "of", "the", "é", "日本", "x-y", "Ash", "elm"]
    docs = [(rng.choice(["en", "fr", None]), "".join(rng.choices(words, k=1)[0] + rng.choice([" ", " ", "\t ", ", ", "\n"]) for _ in range(rng.randint(0, 60)))) for _ in range(120)]
    docs += [("en", "one fixed phrase of five words")] * 12 + [("de", "a a a a a a a")] * 4 + [(None, t) for _, t in odd_texts if len(t or "") < 9000]
    table = spark.createDataFrame([(*d, 0) for d in docs], "lang string, text string, uses long").repartition(3)
    expected = strongest(docs, 6, 40)
    assert len(expected) > 90
    for packet, trie in ((1 << 22, 1 << 20), (300, 40)):
        monkeypatch.setattr(phrases, "PACKET_WORDS", packet)
        monkeypatch.setattr(phrases, "TRIE_PHRASES", trie)
        assert {tuple(r) for r in phrases.collocations(table, 6, 40).collect()} == expected
    assert phrases.collocations(no_docs.selectExpr("*", "'en' as lang")).count() == 0


def test_trie_finds_its_phrases_and_no_others():
    rng = np.random.default_rng(1)
    pairs = np.unique(rng.zipf(1.3, (40_000, 2)) % 3000 + 1, axis=0).astype(np.uint64)
    held = rng.random(len(pairs)) < 0.5
    trie = phrases.Trie(pairs[held, 0].copy(), pairs[held, 1].copy(), 1)
    assert len(trie.check) < 20 * held.sum()
    states = np.column_stack([pairs, np.zeros(len(pairs), np.uint64)]).ravel()
    at, child = trie.advance(states)
    assert (at == 3 * np.flatnonzero(held)).all() and (child == np.arange(held.sum())).all()


def test_scores_beyond_64_bits_are_exact(spark):
    row = spark.range(1).selectExpr("(cast(9000000000 as decimal(19,0)) * cast(900000000000007 as decimal(19,0)) * 1000) div (cast(9000000001 as decimal(19,0)) * cast(9000000011 as decimal(19,0))) as s")
    assert row.first().s == 9000000000 * 900000000000007 * 1000 // (9000000001 * 9000000011)
