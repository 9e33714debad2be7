"""Near-duplicate documents by an exact similarity join of word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches the threshold. All
shingles stand in one global order, the frequent ones last. Documents that link share one of the
first shingles of each (the prefix), which gives the candidates. The order is then cut into
fragments; the overlap of a candidate pair is counted in each fragment by itself and summed.

Copies are never expanded into all pairs. The members of a shingle's list are first compared
with a central member, for as long as that joins many of them. Only lists that still hold several
components afterwards are compared pair by pair, across components. Small sketches of the sets
first rule out pairs that differ in too many shingles, and never any other.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicator_lake.llm.components import connected_components
from indicator_lake.llm.exchange import repeated_mask, with_replies
from indicator_lake.llm.storage import keep_keys, stored
from indicator_lake.llm.words import shingles, split_words, text_chunks

THRESHOLD_PERCENT = 80
FRAGMENTS = 8
COUNTED_SHINGLES = 1 << 20
LOCALLY_FREQUENT = 4
MAX_FREQUENT = 1 << 18
PACKET_POSTINGS = 1 << 16
SKETCH_BITS = 512
WORTHWHILE = 0.1
_U = np.uint64


def shingle_sets(batch: pa.RecordBatch):
    """(row, sorted distinct shingle hashes) of every text of a batch."""
    for start, data, offsets in text_chunks(batch["text"]):
        found, first = shingles(split_words(data, offsets))
        for i in range(len(first) - 1):
            yield start + i, np.unique(found[first[i] : first[i + 1]])


def parity_sketch(values: np.ndarray) -> np.ndarray:
    """Whether an even or odd number of hashes fall on each bit, for about a bit a hash.

    Two sketches of one length differ in at most as many bits as their sets differ in members.
    """
    bits = max(SKETCH_BITS, 1 << len(values).bit_length())
    return np.packbits(np.bincount(values & _U(bits - 1), minlength=bits).astype(np.uint8) & 1)


def folded(sketch: np.ndarray, length: int) -> np.ndarray:
    """A sketch of the same set with ``length`` bytes."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, length))


@F.pandas_udf(T.LongType())
def _sketch_distance(left: pd.Series, right: pd.Series) -> pd.Series:
    def distance(a, b):
        a, b = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
        length = min(len(a), len(b))
        return np.bitwise_count(folded(a, length) ^ folded(b, length)).sum()

    return pd.Series([distance(a, b) for a, b in zip(left, right)], dtype="int64")


def _profile(batches):
    """Each document's set size, key and sketch, and the shingles frequent among a million or so."""
    held, size = [], 0

    def frequent():
        values, copies = np.unique(np.concatenate([np.zeros(0, _U), *held]), return_counts=True)
        often = copies >= LOCALLY_FREQUENT
        return values[often].view(np.int64), copies[often]

    def rows(ids, sizes, keys, sketches, values=(), copies=()):
        blank = [None] * len(values)
        return pa.RecordBatch.from_arrays(
            [
                pa.concat_arrays([ids, pa.array(blank, ids.type)]),
                pa.array([*sizes, *blank], pa.int64()),
                pa.array([*keys, *blank], pa.binary()),
                pa.array([*(s.tobytes() for s in sketches), *blank], pa.binary()),
                pa.array([*(folded(s, SKETCH_BITS // 8).view(np.int64) for s in sketches), *blank], pa.list_(pa.int64())),
                pa.array([*([None] * len(sizes)), *values], pa.int64()),
                pa.array([*([None] * len(sizes)), *copies], pa.int64()),
            ],
            ["doc_id", "n_shingles", "set_key", "sketch", "short_sketch", "shingle", "copies"],
        )

    id_type = pa.int64()
    for batch in batches:
        id_type = batch["doc_id"].type
        sizes, keys, sketches = [], [], []
        for _, values in shingle_sets(batch):
            sizes.append(len(values))
            keys.append(hashlib.blake2b(values, digest_size=16).digest() if len(values) else None)
            sketches.append(parity_sketch(values))
            held.append(values)
            size += len(values)
            if size >= COUNTED_SHINGLES:
                yield rows(pa.array([], id_type), [], [], [], *frequent())
                held, size = [], 0
        yield rows(batch["doc_id"], sizes, keys, sketches)
    yield rows(pa.array([], id_type), [], [], [], *frequent())


def prefix(values: np.ndarray, common: np.ndarray, order: np.ndarray, percent: int) -> np.ndarray:
    """The first shingles of a set, of which any set similar enough shares one.

    ``common`` holds the frequent shingles, sorted, and ``order`` their places in the global
    order, behind all others.
    """
    length = len(values) - -(-percent * len(values) // 100) + 1
    at = np.searchsorted(common, values)
    is_common = common[np.minimum(at, len(common) - 1)] == values if len(common) else np.zeros(len(values), bool)
    rare = values[~is_common][:length]
    if len(rare) == length:
        return rare
    last = at[is_common]
    return np.concatenate([rare, common[last[np.argsort(order[last])][: length - len(rare)]]])


def places(values: np.ndarray, owner: np.ndarray, common: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The place of each shingle in its owner's prefix, from 0."""
    at = np.searchsorted(common, values)
    turn = np.zeros(len(values), np.int64)
    if len(common):
        at = np.minimum(at, len(common) - 1)
        turn = np.where(common[at] == values, order[at] - order.min() + 1, 0)
    sorted_rows = np.lexsort((values, turn, owner))
    first = np.searchsorted(owner[sorted_rows], owner)
    out = np.empty(len(values), np.int64)
    out[sorted_rows] = np.arange(len(values))
    return out - first


def _postings(docs: DataFrame, common: np.ndarray, order: np.ndarray, percent: int) -> DataFrame:
    """(shingle, doc_id, n, at, shared) of the prefix shingles that several documents hold.

    ``n`` is the size of the document's set, ``at`` the shingle's place in its prefix, and
    ``shared`` the share of the prefix that other documents hold too.
    """
    frequent = docs.sparkSession.sparkContext.broadcast((common, order))
    id_type = docs.schema["doc_id"].dataType

    def pack(batches):
        parts, ids, sizes, held = [], [], [], 0
        number = TaskContext.get().partitionId() << 32

        def packet():
            values = np.concatenate(parts)
            owner = np.repeat(np.arange(len(parts), dtype=np.uint32), [len(p) for p in parts])
            turn = np.argsort(values, kind="stable")
            found, runs = np.unique(values[turn], return_counts=True)
            columns = [
                pa.array([number], pa.int64()),
                pa.array([ids]),
                pa.array([sizes], pa.list_(pa.int64())),
                pa.array([found.tobytes()], pa.binary()),
                pa.array([runs.astype(np.uint32).tobytes()], pa.binary()),
                pa.array([owner[turn].tobytes()], pa.binary()),
            ]
            return pa.RecordBatch.from_arrays(columns, ["packet", "ids", "sizes", "hashes", "runs", "rows"])

        for batch in batches:
            names = batch["doc_id"].to_pylist()
            for row, values in shingle_sets(batch):
                if len(values) and names[row] is not None:
                    parts.append(prefix(values, *frequent.value, percent))
                    ids.append(names[row])
                    sizes.append(len(values))
                    held += len(parts[-1])
                if held >= PACKET_POSTINGS:
                    yield packet()
                    parts, ids, sizes, held, number = [], [], [], 0, number + 1
        if held:
            yield packet()

    def unpack(batches):
        for batch in batches:
            for row in batch.to_pylist():
                runs = np.frombuffer(row["runs"], np.uint32)
                shared = np.repeat(repeated_mask(row["replies"]) | (runs > 1), runs)
                owner = np.frombuffer(row["rows"], np.uint32)
                values = np.repeat(np.frombuffer(row["hashes"], _U), runs)
                at = places(values, owner, *frequent.value)[shared]
                values = values[shared].view(np.int64)
                ids, sizes = pa.array(row["ids"]), np.array(row["sizes"])
                held = np.bincount(owner, minlength=len(ids))
                share = np.bincount(owner[shared], minlength=len(ids)) / held
                owner = owner[shared]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values), ids.take(pa.array(owner)), pa.array(sizes[owner]), pa.array(at), pa.array(share[owner])],
                    ["shingle", "doc_id", "n", "at", "shared"],
                )

    packets = stored(
        docs.select("doc_id", "text").mapInArrow(
            pack,
            T.StructType()
            .add("packet", T.LongType())
            .add("ids", T.ArrayType(id_type))
            .add("sizes", T.ArrayType(T.LongType()))
            .add("hashes", T.BinaryType())
            .add("runs", T.BinaryType())
            .add("rows", T.BinaryType()),
        ),
        "postings",
    )
    total = packets.agg(F.sum(F.length("hashes"))).first()[0] or 0
    return stored(
        with_replies(packets, total // 8)
        .drop("packet")
        .mapInArrow(
            unpack,
            T.StructType()
            .add("shingle", T.LongType())
            .add("doc_id", id_type)
            .add("n", T.LongType())
            .add("at", T.LongType())
            .add("shared", T.DoubleType()),
        ),
        "shared-shingles",
    )


def _fragments(docs: DataFrame) -> DataFrame:
    """(doc_id, fragment, packed hashes) of whole shingle sets."""

    def cut(batches):
        for batch in batches:
            rows, parts = [], []
            for row, values in shingle_sets(batch):
                cuts = np.searchsorted(values >> _U(61), np.arange(1, FRAGMENTS, dtype=_U))
                rows.append(row)
                parts.extend(part.tobytes() for part in np.split(values, cuts))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(np.repeat(np.array(rows, np.int64), FRAGMENTS))),
                    pa.array(np.tile(np.arange(FRAGMENTS), len(rows)), pa.int64()),
                    pa.array(parts, pa.binary()),
                ],
                ["doc_id", "fragment", "hashes"],
            )

    schema = T.StructType([docs.schema["doc_id"]]).add("fragment", T.LongType()).add("hashes", T.BinaryType())
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


@F.pandas_udf(T.LongType())
def _overlap(left: pd.Series, right: pd.Series) -> pd.Series:
    def count(a, b):
        both = np.frombuffer(a + b, dtype=_U).copy()
        both.sort(kind="stable")
        return np.count_nonzero(both[1:] == both[:-1])

    return pd.Series([count(a, b) for a, b in zip(left, right)], dtype="int64")


def _links(docs: DataFrame, pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose overlap, summed over the fragments, reaches the threshold."""
    one = sketches.select(F.col("doc_id").alias("a"), F.col("sketch").alias("left"))
    other = sketches.select(F.col("doc_id").alias("b"), F.col("sketch").alias("right"))
    distance = _sketch_distance("left", "right")
    pairs = stored(
        pairs.join(one, "a")
        .join(other, "b")
        .select("a", "b", "n", distance.alias("distance"))
        .where(F.col("distance") * (100 + percent) <= F.col("n") * (100 - percent)),
        "close-pairs",
    )
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    parts = stored(_fragments(keep_keys(docs, stored(ids, "candidates"), "doc_id")), "fragments")
    left = parts.select(F.col("doc_id").alias("a"), "fragment", F.col("hashes").alias("left"))
    right = parts.select(F.col("doc_id").alias("b"), "fragment", F.col("hashes").alias("right"))
    return (
        pairs.join(left, "a")
        .join(right, ["b", "fragment"])
        .select("a", "b", "n", _overlap("left", "right").alias("overlap"))
        .groupBy("a", "b", "n")
        .agg(F.sum("overlap").alias("overlap"))
        .where(F.col("overlap") * 100 >= percent * (F.col("n") - F.col("overlap")))
        .select("a", "b")
    )


def _lists(postings: DataFrame) -> DataFrame:
    """(list, doc_id, n, at, shared): postings, with one list for all shingles of the same documents.

    A passage that many documents share gives the same list once for each of its shingles, and
    each would give the same pairs again. ``at`` is the document's first place among them. Lists
    that fall together by chance only bring more pairs to compare.
    """
    members = postings.groupBy("shingle").agg(
        F.xxhash64(F.count("*"), F.min("doc_id"), F.max("doc_id"), F.bit_xor(F.xxhash64("doc_id"))).alias("list")
    )
    return postings.join(members, "shingle").groupBy("list", "doc_id", "n", "shared").agg(F.min("at").alias("at"))


def _unsettled(postings: DataFrame, components: DataFrame) -> DataFrame:
    """Postings with their components, of the lists whose documents are in several.

    ``largest`` is the component with most documents in the list.
    """
    labelled = postings.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    lists = (
        labelled.groupBy("list", "component")
        .count()
        .groupBy("list")
        .agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("components"))
        .where("components > 1")
        .drop("components")
    )
    return stored(labelled.join(lists, "list"), "unsettled")


def _pairs(joined: DataFrame) -> DataFrame:
    size = (F.col("n") + F.col("m")).alias("n")
    return joined.select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b"), size).distinct()


def _may_link(percent: int):
    """Condition on two postings: different components, and sizes that allow the threshold."""
    sizes = F.least("n", "m") * 100 >= F.greatest("n", "m") * percent
    return sizes & (F.col("component") != F.col("other_component"))


def _central_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Each posting with the most central document of its list and of about its size."""
    band = F.floor(F.log("n") / F.log(F.lit(100 / percent)))
    central = (
        postings.groupBy("list", band.alias("band"))
        .agg(F.max_by(F.struct("doc_id", "n", "component"), F.struct("shared", "n", "doc_id")).alias("hub"))
        .select(
            "list",
            F.explode(F.array(*[F.col("band") + k for k in (-1, 0, 1)])).alias("band"),
            F.col("hub.doc_id").alias("other"),
            F.col("hub.n").alias("m"),
            F.col("hub.component").alias("other_component"),
        )
    )
    return _pairs(postings.withColumn("band", band).join(central, ["list", "band"]).where(_may_link(percent)))


def _remaining_pairs(postings: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """All pairs across components: members outside a list's largest component with the rest.

    A pair needs an overlap that its two sizes set. The first shingle that both hold then leaves
    room for that overlap behind it in either set, so other shared shingles need not give the pair.
    """
    once = (F.col("component") == F.col("largest")) | (F.col("doc_id") < F.col("other"))

    lists = postings.join(sketches.drop("sketch"), "doc_id")
    minor = lists.where("component <> largest").select(
        "list",
        F.col("doc_id").alias("other"),
        F.col("n").alias("m"),
        F.col("at").alias("other_at"),
        F.col("component").alias("other_component"),
        F.col("short_sketch").alias("other_sketch"),
    )
    words = [F.bit_count(F.col("short_sketch")[k].bitwiseXOR(F.col("other_sketch")[k])) for k in range(SKETCH_BITS // 64)]
    close = sum(words[1:], words[0]) * (100 + percent) <= (F.col("n") + F.col("m")) * (100 - percent)
    room = F.least(F.col("n") - F.col("at"), F.col("m") - F.col("other_at"))
    early = room * (100 + percent) >= (F.col("n") + F.col("m")) * percent
    return _pairs(lists.join(minor, "list").where(_may_link(percent) & once & early & close))


def near_duplicates(docs: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """The component of every document under links of at least ``percent`` Jaccard similarity.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are runs without
    white space after lower-casing A-Z; a set holds the distinct runs of five words, or the whole
    sequence of a shorter text. Returns doc_id, n_shingles and component_id, the smallest doc_id
    that links lead to. Documents without words (null texts too) and rows without a doc_id link
    with nothing. Rows that repeat a doc_id with the same text give the same row again.
    """
    id_type = docs.schema["doc_id"].dataType
    profile = stored(
        docs.select("doc_id", "text").mapInArrow(
            _profile,
            T.StructType()
            .add("doc_id", id_type)
            .add("n_shingles", T.LongType())
            .add("set_key", T.BinaryType())
            .add("sketch", T.BinaryType())
            .add("short_sketch", T.ArrayType(T.LongType()))
            .add("shingle", T.LongType())
            .add("copies", T.LongType()),
        ),
        "profile",
    )
    # Only the order depends on this list, never which documents link; so its length may be bounded.
    frequent = (
        profile.where("shingle is not null")
        .groupBy("shingle")
        .agg(F.sum("copies").alias("copies"))
        .orderBy(F.desc("copies"), "shingle")
        .limit(MAX_FREQUENT)
        .toPandas()
    )
    common = frequent["shingle"].to_numpy(np.int64).view(_U)
    turn = np.argsort(common)
    profile = profile.where("n_shingles is not null")

    first = F.min("doc_id").alias("first")
    same = stored(
        profile.where("set_key is not null").groupBy("set_key").agg(first, F.count("*").alias("n")).where("n > 1"), "same-sets"
    )
    copies = stored(
        profile.join(same.select("set_key", "first"), "set_key").where("doc_id > first").select("doc_id", "first"), "copies"
    )
    distinct = docs.join(copies.select("doc_id"), "doc_id", "left_anti")
    postings = stored(_lists(_postings(distinct, common[turn], -turn, percent)), "lists")

    sketches = profile.join(copies, "doc_id", "left_anti").select("doc_id", "sketch", "short_sketch").dropDuplicates(["doc_id"])
    links = []

    def link(pairs: DataFrame) -> tuple[DataFrame, bool]:
        pairs = stored(pairs, "pairs")
        links.append(stored(_links(distinct, pairs, sketches, percent), "links"))
        found = stored(connected_components(reduce(DataFrame.union, links)), "components")
        return found, links[-1].count() > WORTHWHILE * pairs.count()

    unsettled = _unsettled(postings, copies.select(F.col("doc_id").alias("node"), F.col("first").alias("component")).limit(0))
    components, worthwhile = link(_central_pairs(unsettled, percent))
    unsettled = _unsettled(postings, components)
    while worthwhile:
        components, worthwhile = link(_central_pairs(unsettled.where("component <> largest"), percent))
        unsettled = _unsettled(postings, components)
    components, _ = link(_remaining_pairs(unsettled, sketches, percent))
    copies = copies.join(components.withColumnRenamed("node", "first"), "first", "left")
    members = components.union(copies.select("doc_id", F.coalesce("component", "first")))
    return profile.join(members.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
