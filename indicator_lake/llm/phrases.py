"""Phrases whose words occur together more often than chance, by level-wise tries.

A phrase can only be frequent if its parts are. So words come first, then phrases of two words, and
so on. For each length, candidates are phrases that occur often enough where both of their shorter
parts are frequent. They are listed from the text, because all that could be joined from frequent
parts would be the square of the common words. They go into double-array tries, which are
broadcast. In each packet of text numpy moves the states of all positions on by one word at once,
and counts the states reached. The packets' counts are summed.

A packet holds the state of each position of many texts, 0 where no candidate begins. A phrase of
k + 1 words is the state of its first k words, followed by the state of its last k. Tries hold a
bounded number of candidates each; more candidates make more tries, never fewer phrases. Words are
told apart by 64-bit hashes, and only frequent ones are spelled out at the end.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indicator_lake.llm.bpe import gathered
from indicator_lake.llm.storage import stored
from indicator_lake.llm.words import byte_table, mix, split_words, text_chunks

LEAST_USES = 100
LONGEST = 5
SHOWN = 2000
NO_LANGUAGE = "und"
PIECE_ENDS = b".,;:!?\n\v\f\r"
WORDS = byte_table(b" \t" + PIECE_ENDS)
ENDS = np.isin(np.arange(256), list(PIECE_ENDS))
PACKET_WORDS = 1 << 20
MERGED_REPORTS = 1 << 21
TRIE_PHRASES = 1 << 20
TRIED = 64
WINDOW = 1024

SPELLED = "state long, lang string, phrase string, n long"
REPORTS = "phrase long, uses long"
MOVED = "states binary, moved binary, chunk long, uses binary"
STATES = "state long, first long, second long, uses long"
CHUNK = 1 << 12
GROUPS = 256


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _seed(lang: str) -> np.uint64:
    return np.frombuffer(hashlib.blake2b(lang.encode(), digest_size=8).digest(), np.uint64)[0]


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Runs of texts: their words, lower-cased bytes, a hash of each word with its language, and the languages."""
    for batch in batches:
        for start, data, offsets in text_chunks(batch["text"]):
            words = split_words(data, offsets, WORDS)
            if len(words.hashes):
                langs = batch["lang"].slice(start, len(offsets) - 1).dictionary_encode()
                code = np.repeat(langs.indices.to_numpy(), np.diff(words.first))
                names = langs.dictionary.to_pylist()
                hashes = mix(words.hashes ^ np.array([_seed(lang) for lang in names])[code])
                hashes[hashes == 0] = 1
                yield words, data, hashes, code, names


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packets of many texts: word hashes with a 0 before each piece."""
    held, size = [], 0
    for words, data, hashes, *_ in _words(batches):
        text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
        ends = np.cumsum(ENDS[data])[words.starts]
        opens = (np.diff(text, prepend=-1) != 0) | (np.diff(ends, prepend=-1) != 0)
        states = np.zeros(len(hashes) + np.count_nonzero(opens), np.uint64)
        states[np.arange(len(hashes)) + np.cumsum(opens)] = hashes
        held.append(states)
        size += len(states)
        if size >= PACKET_WORDS:
            yield _packet(np.concatenate(held))
            held, size = [], 0
    if held:
        yield _packet(np.concatenate(held))


def _packet(states: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([states.tobytes()], pa.binary()), pa.nulls(1, pa.binary())], ["states", "moved"])


def _spelled(docs: DataFrame, words: DataFrame) -> DataFrame:
    """The language and text of each word of ``words``, which has state and first, its hash.

    Rows without a state give the number of all words of a language, as ``n``.
    """
    found, blocks = [], 1 + words.count() // TRIE_PHRASES
    for block in range(blocks):
        rows = words.where(F.pmod(F.xxhash64("first"), F.lit(blocks)) == block).select("first", "state").toPandas().to_numpy(np.int64)
        rows = rows[np.argsort(rows[:, 0].view(np.uint64))] if len(rows) else np.zeros((1, 2), np.int64)
        shared = docs.sparkSession.sparkContext.broadcast((rows[:, 0].copy().view(np.uint64), rows[:, 1].copy()))

        def spell(batches: Iterator[pa.RecordBatch], shared=shared, counts=block == 0) -> Iterator[pa.RecordBatch]:
            known, numbers = shared.value
            missing, total = numbers > 0, Counter()
            for words, data, hashes, code, names in _words(batches):
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                wanted = np.flatnonzero((known[place] == hashes) & missing[place])
                place, first = np.unique(place[wanted], return_index=True)
                missing[place] = False
                at = wanted[first]
                sizes = (words.ends - words.starts)[at]
                bounds = pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32).tobytes())
                texts = pa.StringArray.from_buffers(len(at), bounds, pa.py_buffer(gathered(WORDS[data], words.starts[at], sizes).tobytes()))
                total.update(dict(zip(names, np.bincount(code, minlength=len(names)).tolist())))
                langs = pa.array(names).take(pa.array(code[at]))
                yield pa.RecordBatch.from_arrays([pa.array(numbers[place]), langs, texts, pa.nulls(len(at), pa.int64())], _names(SPELLED))
            if counts and total:
                blank = [pa.nulls(len(total), t) for t in (pa.int64(), pa.string())]
                langs, n = pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())
                yield pa.RecordBatch.from_arrays([blank[0], langs, blank[1], n], _names(SPELLED))

        found.append(docs.mapInArrow(spell, SPELLED))
    return reduce(DataFrame.unionAll, found)


def words_in(states: np.ndarray) -> np.ndarray:
    """All states but 0."""
    return states[states != 0]


def pairs_in(states: np.ndarray) -> np.ndarray:
    """All pairs of neighbouring states, 0 excepted, the first in the upper half of each number."""
    at = np.flatnonzero((states[:-1] != 0) & (states[1:] != 0))
    return states[at].astype(np.uint64) << np.uint64(32) | states[at + 1]


class Alphabet:
    """The first level: single words, found by their sorted hashes."""

    states, phrases_in = np.uint64, staticmethod(words_in)

    def __init__(self, first: np.ndarray, second: np.ndarray, offset: int):
        self.first, self.second, self.offset = first, second, offset

    def advance(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = np.minimum(np.searchsorted(self.first, states), len(self.first) - 1)
        at = np.flatnonzero((self.first[place] == states) & (states != 0))
        return at, place[at]


class Trie:
    """A further level of phrases, as a double array.

    The child of parent p by symbol s lies in slot base[p] + s, if ``check`` says that the slot
    belongs to p. Parents are states of a phrase without its last word, symbols those without its
    first; both are numbered by their places in sorted lists. Phrase i gets the state offset + i.
    """

    states, phrases_in = np.uint32, staticmethod(pairs_in)

    def __init__(self, first: np.ndarray, second: np.ndarray, offset: int):
        self.first, self.second, self.offset = first, second, offset
        self.parents, begins, parent, sizes = np.unique(first, return_index=True, return_inverse=True, return_counts=True)
        self.symbols, symbol = np.unique(second, return_inverse=True)
        self.base = self._place(begins, sizes, symbol)
        slots = self.base[parent] + symbol
        self.check = np.full(slots.max() + 1, -1, np.int32)
        self.child = np.zeros(slots.max() + 1, np.int32)
        self.check[slots], self.child[slots] = parent, np.arange(len(first))

    @staticmethod
    def _place(begins: np.ndarray, sizes: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """A base for each parent, so that no two children share a slot; large families choose first."""
        base, low = np.zeros(len(begins), np.int64), 0
        used = np.zeros(2 * len(symbol) + WINDOW, bool)
        for p in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            own = symbol[begins[p] : begins[p] + sizes[p]]
            own = own - own[0]
            while True:
                if low + WINDOW + own[-1] >= len(used):
                    used = np.concatenate([used, np.zeros(len(used) + own[-1], bool)])
                free = low + np.flatnonzero(~used[low : low + WINDOW])[:TRIED]
                fits = free[~used[free[:, None] + own].any(axis=1)]
                if len(fits):
                    break
                low = free[-1] + 1 if len(free) else low + WINDOW
            used[fits[0] + own] = True
            base[p] = fits[0] - symbol[begins[p]]
        single = np.flatnonzero(sizes == 1)
        free = np.flatnonzero(~used)[: len(single)]
        free = np.concatenate([free, len(used) + np.arange(len(single) - len(free))])
        base[single] = free - symbol[begins[single]]
        return base

    def advance(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions from which the next word leads to a phrase of this trie, and its number."""
        at = np.flatnonzero((states[:-1] != 0) & (states[1:] != 0))
        parent = np.minimum(np.searchsorted(self.parents, states[at]), len(self.parents) - 1)
        symbol = np.minimum(np.searchsorted(self.symbols, states[at + 1]), len(self.symbols) - 1)
        known = (self.parents[parent] == states[at]) & (self.symbols[symbol] == states[at + 1])
        at, parent, slots = at[known], parent[known], (self.base[parent] + symbol)[known]
        inside = (slots >= 0) & (slots < len(self.check))
        at, parent, slots = at[inside], parent[inside], slots[inside]
        found = self.check[slots] == parent
        return at[found], self.child[slots[found]]


def _summed(parts: DataFrame, shared, offset: int) -> DataFrame:
    """The state, parts and uses of each phrase of a trie, from the counts of all tasks.

    Counts come in chunks of CHUNK phrases. Those of some tasks are added first, so that no group
    holds a chunk of every task.
    """

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(u.as_buffer(), np.int64) for u in table["uses"])
        return pa.table({"chunk": table["chunk"][:1], "uses": pa.array([total.tobytes()], pa.binary())})

    def listed(table: pa.Table) -> pa.Table:
        uses = np.frombuffer(add(table)["uses"][0].as_buffer(), np.int64)
        at = table["chunk"][0].as_py() * CHUNK + np.arange(len(uses))
        columns = (at + offset, shared.value.first[at].view(np.int64), shared.value.second[at].view(np.int64), uses)
        return pa.table([pa.array(c) for c in columns], _names(STATES))

    some = parts.select("chunk", "uses", F.pmod(F.xxhash64("uses"), F.lit(GROUPS)).alias("some")).groupBy("chunk", "some")
    return some.applyInArrow(add, "chunk long, uses binary").groupBy("chunk").applyInArrow(listed, STATES)


def _advance(packets: DataFrame, candidates: DataFrame, level: type) -> tuple[DataFrame, DataFrame]:
    """Packets with the states of the candidates, and each candidate's state and uses.

    ``candidates`` has first and second. They are dealt into blocks of about TRIE_PHRASES.
    """
    spark, counts = packets.sparkSession, []
    blocks, offset = 1 + candidates.count() // TRIE_PHRASES, 1
    for block in range(blocks):
        chosen = candidates.where(F.pmod(F.xxhash64("first", "second"), F.lit(blocks)) == block)
        rows = chosen.select("first", "second").toPandas().to_numpy(np.int64).view(np.uint64)
        rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
        shared = spark.sparkContext.broadcast(level(rows[:, 0].copy(), rows[:, 1].copy(), offset) if len(rows) else None)
        opened = _packed if level is Alphabet and block == 0 else iter

        def move(batches: Iterator[pa.RecordBatch], shared=shared, opened=opened, last=block == blocks - 1) -> Iterator[pa.RecordBatch]:
            trie = shared.value
            uses = np.zeros(len(trie.first) if trie else 0, np.int64)
            for batch in opened(batches):
                for states, moved in zip(batch["states"], batch["moved"]):
                    before = np.frombuffer(states.as_buffer(), level.states)
                    after = np.frombuffer(moved.as_buffer(), np.uint32).copy() if moved.is_valid else np.zeros(len(before), np.uint32)
                    if trie:
                        at, child = trie.advance(before)
                        after[at] = child + trie.offset
                        uses += np.bincount(child, minlength=len(uses))
                    if last:  # a run of zeros separates as well as one
                        after = after[(after != 0) | (np.concatenate([[1], after[:-1]]) != 0)]
                    columns = [pa.array([c], pa.binary()) for c in (None if last else states.as_py(), after.tobytes())]
                    yield pa.RecordBatch.from_arrays([*columns, pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary())], _names(MOVED))
            if uses.any():
                chunks = [uses[i : i + CHUNK].tobytes() for i in range(0, len(uses), CHUNK)]
                blank = pa.nulls(len(chunks), pa.binary())
                yield pa.RecordBatch.from_arrays([blank, blank, pa.array(range(len(chunks)), pa.int64()), pa.array(chunks, pa.binary())], _names(MOVED))

        both = stored(packets.mapInArrow(move, MOVED), "phrase_states")
        packets = both.where("moved is not null").select("states", "moved")
        counts.append(_summed(both.where("chunk is not null"), shared, offset))
        offset += len(rows)
    return packets.select(F.col("moved").alias("states"), F.lit(None).cast("binary").alias("moved")), reduce(DataFrame.unionAll, counts)


def _candidates(packets: DataFrame, least: int, level: type) -> DataFrame:
    """Words, or pairs of neighbouring states, that occur at least ``least`` times."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases, uses = [], []

        def merged() -> pa.RecordBatch:
            values, at = np.unique(np.concatenate(phrases), return_inverse=True)
            total = np.bincount(at, np.concatenate(uses), len(values)).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(total)], _names(REPORTS))

        for batch in _packed(batches) if level is Alphabet else batches:
            for states in batch["states"]:
                found = np.unique(level.phrases_in(np.frombuffer(states.as_buffer(), level.states)), return_counts=True)
                phrases.append(found[0])
                uses.append(found[1])
                if sum(map(len, phrases)) >= MERGED_REPORTS:
                    yield merged()
                    phrases, uses = [], []
        if phrases:
            yield merged()

    reports = packets.mapInArrow(report, REPORTS).groupBy("phrase").agg(F.sum("uses").alias("uses"))
    often = reports.where(F.col("uses") >= least)
    if level is Alphabet:
        return often.select(F.col("phrase").alias("first"), F.lit(0).cast("long").alias("second"))
    return often.select(
        F.shiftrightunsigned("phrase", 32).alias("first"), F.col("phrase").bitwiseAND(F.lit(0xFFFFFFFF)).alias("second")
    )


def frequent_phrases(docs: DataFrame, least: int = LEAST_USES, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words with at least ``least`` uses, their words, and each language's size.

    The first table has lang, phrase (its words joined by spaces), length and uses, the second lang
    and n, the number of all words.
    """
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    packets, levels = docs, []  # the first level reads the texts themselves
    for length in range(1, longest + 1):
        level = Trie if levels else Alphabet
        candidates = stored(_candidates(packets, least, level), "phrase_candidates")
        packets, counts = _advance(packets, candidates, level)
        levels.append(stored(counts.where(F.col("uses") >= least), "phrases"))

    # Words that are in no longer phrase aren't part of any cut either.
    inside = levels[1].select(F.explode(F.array("first", "second")).alias("state")).distinct()
    words = stored(_spelled(docs, levels[0].join(inside, "state", "left_semi")), "words")
    sizes = words.where("state is null").groupBy("lang").agg(F.sum("n").alias("n"))
    spelled = words.where("state is not null").dropDuplicates(["state"]).select("state", "lang", "phrase", F.col("phrase").alias("last"))
    found = []
    for length, level in enumerate(levels, 1):
        if length > 1:
            start = spelled.select(F.col("state").alias("first"), "lang", F.col("phrase").alias("start"))
            end = spelled.select(F.col("state").alias("second"), "last")
            joined = level.join(start, "first").join(end, "second")
            spelled = stored(joined.select("state", "lang", F.concat_ws(" ", "start", "last").alias("phrase"), "last"), "spelled")
        found.append(level.join(spelled, "state").select("lang", "phrase", F.lit(length).alias("length"), "uses"))
    return stored(reduce(DataFrame.unionAll, found), "frequent_phrases"), sizes


def collocations(docs: DataFrame, least: int = LEAST_USES, shown: int = SHOWN) -> DataFrame:
    """Each language's ``shown`` strongest phrases of two to five words.

    ``docs`` has lang and text; other columns are ignored. A null text counts as empty and a null
    language as NO_LANGUAGE; repeated rows count each time. Only A-Z are lower-cased. Phrases end at
    punctuation and line ends. A phrase is cut after each of its words: ``l`` and ``r`` are the uses
    of both parts, ``a`` its own, ``n`` all words of the language. The score is a thousand times
    a * n / (l * r), rounded down, for the cut that makes it lowest, the first of equal ones. A
    phrase is left out if a longer one accounts for all its uses. Returns lang, rank, phrase, a, l,
    r, n and score; an empty table gives no rows.
    """
    phrases, sizes = frequent_phrases(docs, least)
    several = phrases.where("length > 1")
    shorter = F.expr("explode(array(substring_index(phrase, ' ', length - 1), substring_index(phrase, ' ', 1 - length)))")
    inside = several.where("length > 2").select("lang", shorter.alias("phrase"), "uses").groupBy("lang", "phrase").agg(F.max("uses").alias("longer"))
    kept = several.join(inside, ["lang", "phrase"], "left").where("longer is null or longer < uses").drop("longer")
    cut = F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut")
    cuts = kept.select("*", cut).withColumns(
        {"left": F.expr("substring_index(phrase, ' ', cut)"), "right": F.expr("substring_index(phrase, ' ', cut - length)")}
    )
    parts = phrases.select("lang", F.col("phrase").alias("part"), F.col("uses").alias("part_uses"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.withColumnsRenamed({"part": side, "part_uses": name}), ["lang", side])
    big = {c: F.col(c).cast("decimal(19,0)") for c in ("uses", "n", "l", "r")}
    cuts = cuts.join(sizes, "lang").withColumns({f"big_{c}": v for c, v in big.items()})
    cuts = cuts.withColumn("score", F.expr("(big_uses * big_n * 1000) div (big_l * big_r)"))
    lowest = F.min(F.struct("score", "cut", "l", "r", "n")).alias("lowest")
    scored = cuts.groupBy("lang", "phrase", F.col("uses").alias("a")).agg(lowest).select("lang", "phrase", "a", "lowest.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= shown)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
