"""Finding benchmark items inside documents.

A window of an item's length slides over each document. Windows that hold enough of the benchmark's
shingles get a SimHash of their words. An index over blocks of the fingerprints gives every item
within the radius, and the weighted similarity of the shingles decides.

The benchmark is the query set: it is taken in blocks of bounded size, and each block is sent to
all documents. How rare a shingle is always counts over the whole benchmark.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicator_lake.llm.words import SHINGLE_WORDS, UNPUNCTUATED, Words, shingles, split_words, text_chunks

SIMILARITY = 0.8
RADIUS = 15
BLOCKS = 4
BLOCK_BITS = 16
BLOCK_ITEMS = 2000
BLOCK_BYTES = 8 << 20
WINDOWS_AT_ONCE = 512
_U = np.uint64


def simhash(words: np.ndarray) -> np.ndarray:
    """64-bit fingerprints of the rows of a matrix of word hashes."""
    out = np.zeros(len(words), dtype=_U)
    for bit in range(64):
        ones = ((words >> _U(bit)) & _U(1)).sum(axis=1)
        out |= (ones * _U(2) > _U(words.shape[1])).astype(_U) << _U(bit)
    return out


class Items:
    """A block of benchmark items with the index of their fingerprints.

    Fingerprints within RADIUS differ by at most RADIUS // BLOCKS bits in one of their blocks, so
    each item is filed under all such values of each of its blocks. ``holders`` is what
    ``shingle_holders`` returns for the whole benchmark; without it, this block is the whole.
    """

    def __init__(self, ids: list, texts: list[str], holders: tuple[int, np.ndarray, np.ndarray] | None = None):
        self.ids, self.words, self.sets = [], [], []
        for start, data, offsets in text_chunks(pa.array(texts, pa.string())):
            words = split_words(data, offsets, UNPUNCTUATED)
            for i in range(len(offsets) - 1):
                own = words.hashes[words.first[i] : words.first[i + 1]]
                if len(own):
                    self.ids.append(ids[start + i])
                    self.words.append(own)
        self.lengths = np.array([len(w) for w in self.words], dtype=np.int64)
        parts = [self.shingles_of(w) for w in self.words]
        self.known, uses = np.unique(np.concatenate([np.zeros(0, _U), *map(np.unique, parts)]), return_counts=True)
        total, common, counts = holders or (len(parts), self.known[uses > 1], uses[uses > 1])
        self.new_weight = np.log1p(total)
        self.common = np.append(common, ~_U(0))  # never empty
        self.common_weights = np.append(np.log1p(total / counts), self.new_weight)
        self.weights = self.weight(self.known)
        self.sets = [np.unique(p, return_counts=True) for p in parts]
        self.totals = np.array([self.weight(v) @ c for v, c in self.sets])
        prints = np.concatenate([np.zeros(0, _U), *(simhash(w[None, :]) for w in self.words)])
        self.prints = prints
        near = [sum(1 << b for b in bits) for n in range(RADIUS // BLOCKS + 1) for bits in combinations(range(BLOCK_BITS), n)]
        self.index = []
        for block in range(BLOCKS):
            values = (self.part(prints, block)[:, None] ^ np.array(near)).ravel()
            order = np.argsort(values, kind="stable")
            self.index.append((values[order], order // len(near)))

    @staticmethod
    def shingles_of(words: np.ndarray) -> np.ndarray:
        return shingles(Words(words, np.array([0, len(words)]), words, words))[0]

    @staticmethod
    def part(prints: np.ndarray, block: int) -> np.ndarray:
        return ((prints >> _U(block * BLOCK_BITS)) & _U((1 << BLOCK_BITS) - 1)).astype(np.int64)

    def weight(self, values: np.ndarray) -> np.ndarray:
        """Rare shingles weigh more; those outside the benchmark count like those of one item."""
        at = np.searchsorted(self.common, values)
        return np.where(self.common[at] == values, self.common_weights[at], self.new_weight)

    def within_radius(self, prints: np.ndarray) -> np.ndarray:
        """Distinct (row of ``prints``, item) pairs within RADIUS."""
        found = []
        for block, (values, items) in enumerate(self.index):
            part = self.part(prints, block)
            low, high = np.searchsorted(values, part), np.searchsorted(values, part, side="right")
            rows = np.repeat(np.arange(len(prints)), high - low)
            at = np.arange(len(rows)) - np.repeat(np.cumsum(high - low) - high, high - low)
            found.append(np.stack([rows, items[at]], axis=1))
        pairs = np.concatenate(found)
        near = np.bitwise_count(prints[pairs[:, 0]] ^ self.prints[pairs[:, 1]]) <= RADIUS
        return np.unique(pairs[near], axis=0)

    def similarity(self, window: np.ndarray, item: int) -> float:
        """Weighted Jaccard similarity of two bags of shingles."""
        own, counts = self.sets[item]
        values, uses = np.unique(window, return_counts=True)
        both, i, j = np.intersect1d(values, own, assume_unique=True, return_indices=True)
        shared = self.weight(both) @ np.minimum(uses[i], counts[j])
        return shared / (self.weight(values) @ uses + self.totals[item] - shared)

    def search(self, words: np.ndarray) -> dict[int, tuple[float, int]]:
        """For each item found in a text, its best similarity and the first word of that window."""
        best: dict[int, tuple[float, int]] = {}
        for size in np.unique(np.minimum(self.lengths, SHINGLE_WORDS)):
            runs = self._runs(words, size)
            at = np.minimum(np.searchsorted(self.known, runs), len(self.known) - 1)
            hits = np.concatenate([[0.0], np.cumsum(np.where(self.known[at] == runs, self.weights[at], 0))])
            least = SIMILARITY * self.totals - 1e-6
            fits = (np.minimum(self.lengths, SHINGLE_WORDS) == size) & (least <= hits[-1])
            for length in np.unique(self.lengths[fits]):
                width = min(length, len(words)) - size + 1
                enough = least[fits & (self.lengths == length)].min()
                starts = np.flatnonzero(hits[width:] - hits[: len(hits) - width] >= enough)
                for i in range(0, len(starts), WINDOWS_AT_ONCE):
                    some = starts[i : i + WINDOWS_AT_ONCE]
                    prints = simhash(words[some[:, None] + np.arange(width + size - 1)])
                    for row, item in self.within_radius(prints).tolist():
                        if self.lengths[item] == length:
                            start = int(some[row])
                            value = self.similarity(runs[start : start + width], item)
                            if value >= SIMILARITY and value > best.get(item, (0.0,))[0]:
                                best[item] = (float(value), start)
        return best

    @staticmethod
    def _runs(words: np.ndarray, size: int) -> np.ndarray:
        if len(words) < size:
            return np.zeros(0, _U)
        return shingles(Words(words, np.array([0, len(words)]), words, words), int(size))[0]


def shingle_holders(benchmark: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of items with words, the shingles that several items hold, and how many hold each."""

    def held(batches):
        for batch in batches:
            for _, data, offsets in text_chunks(batch["text"]):
                runs, first = shingles(split_words(data, offsets, UNPUNCTUATED))
                items = [np.unique(runs[a:b]) for a, b in zip(first[:-1], first[1:]) if b > a]
                found = np.concatenate([np.zeros(0, _U), *items]).view(np.int64)
                # one null for each item counts the items
                column = pa.concat_arrays([pa.array(found), pa.nulls(len(items), pa.int64())])
                yield pa.RecordBatch.from_arrays([column], ["shingle"])

    counts = benchmark.select("text").mapInArrow(held, "shingle long").groupBy("shingle").count()
    rows = counts.where("count > 1 or shingle is null").collect()
    total = sum(r["count"] for r in rows if r.shingle is None)
    common = np.array([r.shingle for r in rows if r.shingle is not None], np.int64).view(_U)
    uses = np.array([r["count"] for r in rows if r.shingle is not None], np.int64)
    order = np.argsort(common)
    return total, common[order], uses[order]


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark items that documents contain: doc_id, item_id, similarity and first_word.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are ignored. Case
    and punctuation don't count. A pair is returned once, with its best window, if the weighted
    similarity of the runs of five words reaches SIMILARITY. Items of fewer words match as a
    whole. Null and wordless texts match nothing; clean documents have no row.
    """
    schema = T.StructType(
        [docs.schema["doc_id"], benchmark.schema["item_id"], T.StructField("similarity", T.DoubleType()), T.StructField("first_word", T.LongType())]
    )
    size = benchmark.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    blocks = 1 + max(size[0] // BLOCK_ITEMS, (size[1] or 0) // BLOCK_BYTES)
    holders = shingle_holders(benchmark) if blocks > 1 else None
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        items = Items([r.item_id for r in rows], [r.text for r in rows], holders)
        if items.ids:
            found = found.union(_search(docs, items, schema))
    return found


def _search(docs: DataFrame, items: Items, schema: T.StructType) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches):
        items = shared.value
        sizes = np.unique(np.minimum(items.lengths, SHINGLE_WORDS))
        for batch in batches:
            rows, found = [], []
            for start, data, offsets in text_chunks(batch["text"]):
                words = split_words(data, offsets, UNPUNCTUATED)
                hit = np.zeros(len(offsets) - 1, dtype=bool)
                for size in sizes:
                    runs, first = shingles(words, int(size))
                    at = np.searchsorted(items.known, runs)
                    hits = np.flatnonzero(items.known[np.minimum(at, len(items.known) - 1)] == runs)
                    hit[np.searchsorted(first, hits, side="right") - 1] = True
                for i in np.flatnonzero(hit):
                    for item, place in items.search(words.hashes[words.first[i] : words.first[i + 1]]).items():
                        rows.append(start + i)
                        found.append((items.ids[item], *place))
            columns = list(zip(*found)) or [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(columns[0], pa.int64() if not found else None), pa.array(columns[1], pa.float64()), pa.array(columns[2], pa.int64())],
                schema.fieldNames(),
            )

    return docs.select("doc_id", "text").mapInArrow(search, schema)
