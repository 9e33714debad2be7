"""Known forms against the plain patterns, and the model against brute force and on held-out examples."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from indicator_lake.llm import personal_data as pd

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def field():
    return pd.SpanField().fit(pd.made_up_examples())


def test_known_forms_equal_the_plain_patterns():
    rng = random.Random(2)
    pieces = ["1", "12", "255", "300", ".", ".", "@", "a", "b-c", "_", " ", "-", "+", "(", ")", "é", "4111 1111 1111 1111", "a@b.c_d@e.f", "+1 (201) 555-0101"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        plain = [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if pd.VALID[k](m[0])]
        assert pd.known_spans(text) == plain


def test_checksum_and_limits():
    assert pd.passes_checksum("4111111111111111") and not pd.passes_checksum("4111111111111112")  # a well-known test number
    assert pd.VALID["ip"]("0001.2.3.255") and pd.VALID["ip"]("0" * 9999 + ".0.0.1") and not pd.VALID["ip"]("1.2.3.256")


def test_long_texts_take_little_time():
    text = "x" * 200_000 + "@ " + "1" * 200_000 + " " + "1." * 50_000
    assert pd.known_spans(text) == [("ip", i, i + 7) for i in range(200_003 + 200_000, len(text) - 7, 8)]


def ways(stretch, at=0):
    """Every way to cut a stretch into segments with labels."""
    if at == stretch.size:
        yield []
        return
    for k, (i, j, _) in enumerate(stretch.segments):
        if i == at:
            for rest in ways(stretch, j):
                for label in [0] if k < stretch.size else range(1, len(pd.LABELS)):
                    yield [(k, label), *rest]


def test_best_cut_and_slopes_equal_brute_force(field):
    text = "to a@b.c 12"
    small = pd.SpanField()
    small.features = field.features
    rng = np.random.default_rng(0)
    small.weights, small.after = rng.normal(size=field.weights.shape) / 4, rng.normal(size=field.after.shape)
    stretch = pd.Stretch(text)
    scores = small.scores(stretch)
    cuts = list(ways(stretch))
    totals = np.array([sum(scores[s] for s in cut) + sum(small.after[a[1], b[1]] for a, b in itertools.pairwise(cut)) for cut in cuts])
    best = [(pd.LABELS[y], stretch.places[stretch.segments[k][0]], stretch.places[stretch.segments[k][1]]) for k, y in cuts[totals.argmax()] if y]
    assert small.best(text) == best
    expected = np.zeros_like(scores)
    for cut, p in zip(cuts, np.exp(totals - totals.max()) / np.exp(totals - totals.max()).sum()):
        for k, y in cut:
            expected[k, y] += p
    slope, _ = small._slopes(stretch, [])
    slope[np.arange(stretch.size), 0] -= 1  # the marked cut has no spans
    assert np.allclose(-slope, expected)


def test_model_finds_held_out_spans(field):
    right = found = marked = 0
    for text, spans in pd.made_up_examples(300, seed=99):
        got = field.best(text)
        right, found, marked = right + len(set(got) & set(spans)), found + len(got), marked + len(spans)
    assert right / found > 0.95 and right / marked > 0.95


def test_spans_of_texts(spark, field, docs, no_docs):
    # Numbers and addresses are made up for the test.
    texts = [
        (1, "🙂 write to jo.34@mail.example.com or +1 (201) 555-0101, from 10.0.0.7"),
        (2, "paid with 4111-1111-1111-1111. Licensed under version 2.0 of 2024-01-15"),
        (3, "call (201) 555-0101 today"),
        (4, None),
        (4, None),
    ]
    rows = pd.personal_data(spark.createDataFrame(texts, "doc_id long, text string"), field).collect()
    got = {r.doc_id: [(s.kind, texts[r.doc_id - 1][1][s.start : s.end], s.known) for s in r.spans] for r in rows}
    assert got == {
        1: [("email", "jo.34@mail.example.com", True), ("ip", "10.0.0.7", True), ("phone", "+1 (201) 555-0101", True)],
        2: [("card", "4111-1111-1111-1111", True)],
        3: [("phone", "(201) 555-0101", False)],
        4: [],
    }
    assert len(rows) == 5 and pd.personal_data(no_docs, field).count() == 0
    assert pd.personal_data(docs, field).where("size(spans) > 0").count() == 0
