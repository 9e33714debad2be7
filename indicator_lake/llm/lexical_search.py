"""Ranked lexical search by exact inner products in sparse ball trees.

A document is a sparse vector over the terms of all queries; its score for a query is the sum of
its entries for the query's terms. Each task gathers its documents into trees of balls around their
centres. No vector in a ball can score higher than the centre does plus the radius times the
length of the query, nor higher than the centre plus the radii along the query's own terms. Subtrees
are taken best first and left out once the lesser bound falls below the lowest of the best scores
so far. Bounds are rounded up, and scores at the leaves are exact integers, so the ranking is that
of a comparison with every document.

The queries are taken in blocks of bounded size. Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicator_lake.llm.storage import stored
from indicator_lake.llm.words import byte_table, split_words, text_chunks

# Digits, letters and all characters outside ASCII make up terms.
TERMS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
TOP = 50
BLOCK_ITEMS = 1000
BLOCK_BYTES = 1 << 20
TREE_DOCS = 4096
TREE_ENTRIES = 1 << 20
LEAF_DOCS = 64
GROUPS = 256
ROUNDING = 1e-9
NO_ID = np.iinfo(np.int64).max


@dataclass
class Vectors:
    """Sparse rows: row i has the entries from first[i] to first[i + 1]; none is empty."""

    ids: np.ndarray
    first: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.values * weights[self.terms], self.first[:-1])

    def take(self, rows: np.ndarray) -> Vectors:
        sizes = np.diff(self.first)[rows]
        first = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(first[-1]) + np.repeat(self.first[rows] - first[:-1], sizes)
        return Vectors(self.ids[rows], first, self.terms[at], self.values[at])


class Ball:
    """A centre, radii that reach every vector, and two smaller balls or the vectors themselves.

    ``radius`` is the greatest distance from the centre, and ``reach`` how far vectors exceed it in
    each term.
    """

    def __init__(self, vectors: Vectors, width: int):
        centre = np.bincount(vectors.terms, vectors.values, width) / len(vectors.ids)
        norms = np.add.reduceat(vectors.values.astype(float) ** 2, vectors.first[:-1])
        apart = norms - 2 * vectors.dot(centre) + centre @ centre
        self.radius = math.sqrt(max(apart.max(), 0) + ROUNDING * (norms.max() + centre @ centre))
        self.terms = np.flatnonzero(centre)
        highest = np.zeros(width, np.int64)
        np.maximum.at(highest, vectors.terms, vectors.values)
        self.centre = np.append(centre[self.terms], 0)
        self.reach = np.append(highest[self.terms], 0) - self.centre
        self.vectors, self.parts = vectors, ()
        if len(vectors.ids) > LEAF_DOCS:
            farthest = vectors.take(np.array([np.argmax(apart)]))
            direction = -centre
            direction[farthest.terms] += farthest.values
            order = np.argsort(vectors.dot(direction), kind="stable")
            halves = np.array_split(order, 2)
            self.vectors, self.parts = None, [Ball(vectors.take(np.sort(half)), width) for half in halves]

    def bound(self, query: np.ndarray) -> float:
        """No vector of the ball scores more for the sorted terms of a query."""
        at = np.searchsorted(self.terms, query)
        found = self.terms[np.minimum(at, len(self.terms) - 1)] == query
        at = np.where(found, at, -1)
        apart = min(math.sqrt(len(query)) * self.radius, self.reach[at].sum())
        return (self.centre[at].sum() + apart) * (1 + ROUNDING) + 1


class Best:
    """The highest scores of a query so far; of equal ones those with the smallest ids."""

    def __init__(self, size: int):
        self.size, self.scores, self.ids = size, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """Only documents that reach this score can still get in."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
            order = np.lexsort((ids, -scores))[: self.size]
            self.scores, self.ids = scores[order], ids[order]


def search(tree: Ball, query: np.ndarray, width: int, best: Best) -> None:
    """Put the tree's best vectors for the query into ``best``."""
    chosen = np.zeros(width, np.int64)
    chosen[query] = 1
    waiting = [(-tree.bound(query), 0, tree)]
    number = 0
    while waiting and -waiting[0][0] >= best.least:
        ball = heapq.heappop(waiting)[2]
        for part in ball.parts:
            number += 1
            heapq.heappush(waiting, (-part.bound(query), number, part))
        if ball.vectors is not None:
            best.add(ball.vectors.dot(chosen), ball.vectors.ids)


@dataclass
class Queries:
    """A block of items: their ids, the sorted hashes of all their terms, and each item's terms."""

    ids: list
    terms: np.ndarray
    items: list[np.ndarray]

    @classmethod
    def of(cls, rows: list) -> Queries:
        """The terms of all rows of an item count as its own, once each."""
        held: dict = {}
        for start, data, offsets in text_chunks(pa.array([r.text for r in rows], pa.string())):
            words = split_words(data, offsets, TERMS)
            for i in range(len(offsets) - 1):
                held.setdefault(rows[start + i].item_id, []).append(words.hashes[words.first[i] : words.first[i + 1]])
        sets = {i: np.unique(np.concatenate(h)) for i, h in held.items()}
        terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets.values()]))
        return cls(list(sets), terms, [np.searchsorted(terms, s) for s in sets.values()])


def term_uses(batch: pa.RecordBatch, terms: np.ndarray):
    """For runs of texts: number of the first, their sizes, and (text, term, uses) of the given terms."""
    for start, data, offsets in text_chunks(batch["text"]):
        words = split_words(data, offsets, TERMS)
        sizes = np.diff(words.first)
        at = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
        known = terms[at] == words.hashes
        keys, uses = np.unique((np.repeat(np.arange(len(sizes)), sizes) * len(terms) + at)[known], return_counts=True)
        yield start, sizes, keys // len(terms), keys % len(terms), uses


def _statistics(docs: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """The number of documents with terms, of all their terms, and of documents with each given term."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches):
        holders, some, total = np.zeros(len(shared.value), np.int64), 0, 0
        for batch in batches:
            for _, sizes, _, found, _ in term_uses(batch, shared.value):
                holders += np.bincount(found, minlength=len(holders))
                some, total = some + np.count_nonzero(sizes), total + sizes.sum()
        held = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-2, -1, *held], pa.int64()), pa.array([some, total, *holders[held]], pa.int64())], ["term", "n"]
        )

    counted = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    found = {r.term: r.n for r in counted}
    return found.pop(-2, 0), found.pop(-1, 0), np.array([found.get(t, 0) for t in range(len(terms))], np.int64)


def _best_of_tasks(docs: DataFrame, queries: Queries, top: int, schema: T.StructType) -> DataFrame:
    """Each task's best documents for every item."""
    some, total, holders = _statistics(docs, queries.terms)
    weights = np.array([math.floor(1000 * math.log((2 * some + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((queries, weights))

    def vectors(batch: pa.RecordBatch):
        queries, weights = shared.value
        ids = batch["doc_id"].cast(pa.int64()).fill_null(NO_ID).to_numpy()
        for start, sizes, text, term, uses in term_uses(batch, queries.terms):
            lengths = np.array([50 + 50 * n * some // total for n in sizes.tolist()], np.int64)
            values = weights[term] * (1_000_000_000 * uses // (1000 * uses + 20 * lengths[text]))
            text, term, values = text[values > 0], term[values > 0], values[values > 0]
            rows, first = np.unique(text, return_index=True)
            yield ids[start + rows], np.diff(first, append=len(text)), term, values

    def best(batches):
        queries, weights = shared.value
        found, held = [Best(top) for _ in queries.ids], []

        def search_held():
            ids, sizes, terms, values = (np.concatenate(c) for c in zip(*held))
            if len(ids):
                tree = Ball(Vectors(ids, np.concatenate([[0], np.cumsum(sizes)]), terms, values), len(weights))
                for item, ranking in zip(queries.items, found):
                    if len(item):
                        search(tree, item, len(weights), ranking)
            held.clear()

        for batch in batches:
            for part in vectors(batch):
                held.append(part)
                if sum(len(p[0]) for p in held) >= TREE_DOCS or sum(len(p[2]) for p in held) >= TREE_ENTRIES:
                    search_held()
        if held:
            search_held()
        items = [i for i, b in zip(queries.ids, found) for _ in b.ids]
        ids = np.concatenate([np.zeros(0, np.int64), *(b.ids for b in found)])
        scores = np.concatenate([np.zeros(0, np.int64), *(b.scores for b in found)])
        columns = [pa.array(items, item_type), pa.array(ids, mask=ids == NO_ID), pa.array(scores)]
        yield pa.RecordBatch.from_arrays(columns, schema.fieldNames())

    item_type = pa.int64() if isinstance(schema["item_id"].dataType, T.LongType) else None
    return docs.select("doc_id", "text").mapInArrow(best, schema)


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` highest-scoring documents of each item: item_id, rank, doc_id and score.

    ``docs`` has an integer doc_id and text, ``items`` item_id and text; other columns are ignored.
    A term's weight falls with the number of documents that hold it; its share of a score grows
    with its uses and falls with the document's length. Ranks begin at 1; equal scores are in order
    of doc_id, null last. Repeated documents are ranked one by one, and rows of one item_id make
    one item. Only scores above 0 are returned: items without known terms, null and wordless texts
    and empty tables give no rows.
    """
    schema = T.StructType([items.schema["item_id"]]).add("doc_id", T.LongType()).add("score", T.LongType())
    size = items.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    blocks = 1 + max(size[0] // BLOCK_ITEMS, (size[1] or 0) // BLOCK_BYTES)
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        queries = Queries.of(items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text").collect())
        if len(queries.terms):
            found = found.union(_best_of_tasks(docs, queries, top, schema))
    found = stored(found, "best_of_tasks").withColumn("some", F.pmod(F.xxhash64("doc_id"), F.lit(GROUPS)))
    # The best of some documents first, so that no task sorts the lists of all tasks for an item.
    for groups in (["item_id", "some"], ["item_id"]):
        order = Window.partitionBy(*groups).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return found.select("item_id", "rank", "doc_id", "score")
