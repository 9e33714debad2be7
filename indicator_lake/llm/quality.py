"""A quality classifier: a generalised additive model with pairwise interactions.

Each text has a few measures, each measure a few bins. Shallow trees, boosted in turns over the
measures and then over the pairs that explain most of the rest, add up to one lookup table for
each measure and pair. A score is a sum of table entries.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicator_lake.llm.storage import stored
from indicator_lake.llm.words import SPACED, split_words, text_chunks

MAX_TRAINING_ROWS = 20_000
BINS = 32
ROUNDS = 150
RATE = 0.1
PAIRS = 6
LEAST_ROWS = 10
MEASURES = (
    "bytes",
    "words",
    "word_length",
    "distinct_words",
    "repeated_words",
    "line_words",
    "capitals",
    "digits",
    "stops",
    "marks",
    "other_letters",
)


def _kinds() -> np.ndarray:
    """For each byte the measure that counts it: capitals, digits, stops, marks, other letters, lines."""
    kinds = np.full(256, 6)
    kinds[ord("A") : ord("Z") + 1] = 0
    kinds[ord("0") : ord("9") + 1] = 1
    kinds[list(b".,;:!?'")] = 2
    kinds[list(b"\"#$%&()*+-/<=>@[\\]^_`{|}~")] = 3
    kinds[128:] = 4
    kinds[ord("\n")] = 5
    return kinds


KINDS = _kinds()


def measure(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of MEASURES for each text."""
    words = split_words(data, offsets, SPACED)
    n, size = np.diff(words.first), np.diff(offsets)
    letters = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    again = np.zeros(len(words.hashes) + 1)
    again[2:] = np.cumsum(words.hashes[1:] == words.hashes[:-1])
    distinct = [len(np.unique(words.hashes[a:b])) for a, b in zip(words.first, words.first[1:])]
    text = np.repeat(np.arange(len(n)), size)
    counts = np.bincount(text * 7 + KINDS[data], minlength=len(n) * 7).reshape(-1, 7)
    some, chars = np.maximum(n, 1), np.maximum(size, 1)
    first = np.minimum(words.first[:-1] + 1, len(again) - 1)
    return np.column_stack(
        [
            np.log1p(size),
            np.log1p(n),
            (letters[words.first[1:]] - letters[words.first[:-1]]) / some,
            distinct / some,
            np.maximum(again[words.first[1:]] - again[first], 0) / some,
            np.log1p(n / (counts[:, 5] + 1)),
            *(counts[:, k] / chars for k in range(5)),
        ]
    )


def measures(docs: DataFrame) -> DataFrame:
    """doc_id and the measures of every whole text."""

    def rows(batches):
        for batch in batches:
            found = [measure(data, offsets) for _, data, offsets in text_chunks(batch["text"])]
            values = np.concatenate([np.zeros((0, len(MEASURES))), *found])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(list(values), pa.list_(pa.float64()))], ["doc_id", "measures"])

    schema = T.StructType([docs.schema["doc_id"]]).add("measures", T.ArrayType(T.DoubleType()))
    return docs.select("doc_id", "text").mapInArrow(rows, schema)


def _best_cut(g: np.ndarray, h: np.ndarray, n: np.ndarray) -> tuple[float, int]:
    """The cut of a row of bins that reduces the loss most."""
    gs, hs, ns = np.cumsum(g)[:-1], np.cumsum(h)[:-1], np.cumsum(n)[:-1]
    gain = gs**2 / (hs + 1) + (g.sum() - gs) ** 2 / (h.sum() - hs + 1) - g.sum() ** 2 / (h.sum() + 1)
    gain = np.where((ns >= LEAST_ROWS) & (n.sum() - ns >= LEAST_ROWS), gain, 0)
    cut = int(np.argmax(gain)) if len(gain) else 0
    return (float(gain[cut]), cut + 1) if len(gain) else (0.0, 0)


def _tree(g: np.ndarray, h: np.ndarray, n: np.ndarray, depth: int = 2) -> np.ndarray:
    """The step of a shallow tree for each bin."""
    gain, cut = _best_cut(g, h, n) if depth else (0.0, 0)
    if gain <= 0:
        return np.full(len(g), g.sum() / (h.sum() + 1))
    return np.concatenate([_tree(g[s], h[s], n[s], depth - 1) for s in (slice(cut), slice(cut, None))])


def _pair_tree(g: np.ndarray, h: np.ndarray, n: np.ndarray) -> tuple[float, np.ndarray]:
    """The gain and the steps of a tree that cuts one measure, then each side by the other."""
    best = (0.0, np.zeros_like(g))
    for turned in (False, True):
        a, b, c = (x.T if turned else x for x in (g, h, n))
        _, cut = _best_cut(a.sum(1), b.sum(1), c.sum(1))
        step = np.zeros_like(a)
        for side in (slice(cut), slice(cut, None)):
            step[side] = _tree(a[side].sum(0), b[side].sum(0), c[side].sum(0), 1)
        gain = float((step * a).sum())
        if gain > best[0]:
            best = (gain, step.T if turned else step)
    return best


class AdditiveModel:
    """Lookup tables fitted to rows of measures with labels 0 and 1."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        self.cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in rows.T] if len(rows) else []
        self.start = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        self.tables = [np.zeros(BINS) for _ in self.cuts]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}
        if not 0 < labels.sum() < len(labels):
            return
        bins, total = self.bins(rows), np.full(len(rows), self.start)

        def sums(at: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
            p = 1 / (1 + np.exp(-total))
            return tuple(np.bincount(at, w, size) for w in (labels - p, p * (1 - p), np.ones(len(p))))

        for _ in range(ROUNDS):
            for k, table in enumerate(self.tables):
                step = RATE * _tree(*sums(bins[k], BINS))
                table += step
                total += step[bins[k]]
        grids = {p: bins[p[0]] * BINS + bins[p[1]] for p in combinations(range(len(bins)), 2)}

        def grid_tree(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
            return _pair_tree(*(s.reshape(BINS, BINS) for s in sums(grids[pair], BINS * BINS)))

        chosen = sorted(grids, key=lambda p: -grid_tree(p)[0])[:PAIRS]
        self.pairs = {p: np.zeros((BINS, BINS)) for p in chosen}
        for _ in range(ROUNDS // 3):
            for pair, table in self.pairs.items():
                step = RATE * grid_tree(pair)[1]
                table += step
                total += step.ravel()[grids[pair]]

    def bins(self, rows: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(cuts, column, side="right") for cuts, column in zip(self.cuts, rows.T)]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        bins, total = self.bins(rows), np.full(len(rows), self.start)
        for table, at in zip(self.tables, bins):
            total += table[at]
        for (a, b), table in self.pairs.items():
            total += table[bins[a], bins[b]]
        return 1 / (1 + np.exp(-total))


def quality_scores(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """doc_id, held_out, score and predicted for every document.

    ``labels`` has doc_id and quality (0 or 1). A third of the documents, by the checksum of
    doc_id, is held out; the model learns from at most ``max_rows`` of the other labelled ones,
    chosen by a hash. Only the text goes into a score. A null text counts as empty. Rows without a
    doc_id or a label teach nothing; without labels of both kinds every score is the same.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    rows = stored(measures(docs), "measures").withColumn("held_out", held_out)
    sample = (
        rows.where(~held_out)
        .join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
        .select("measures", "quality")
        .toPandas()
    )
    values = np.array(sample["measures"].tolist(), dtype=float).reshape(-1, len(MEASURES))
    model = docs.sparkSession.sparkContext.broadcast(AdditiveModel(values, sample["quality"].to_numpy(float)))

    @F.pandas_udf(T.DoubleType())
    def score(found: pd.Series) -> pd.Series:
        return pd.Series(model.value.score(np.array(found.tolist(), dtype=float).reshape(-1, len(MEASURES))))

    return rows.select("doc_id", "held_out", score("measures").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
