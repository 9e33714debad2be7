"""Byte-level BPE encoding and decoding of whole texts.

Texts are cut at spaces, and each distinct word is split into pieces once. The distinct pieces of
many texts are merged together: their symbols lie in one flat array, and each round merges, in
every piece at once, the pair that comes first in the merge list. Pairs are looked up by binary
search over sorted pair keys.
"""

from __future__ import annotations

import hashlib
import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CUTS = re.compile(r" (?=\S)")
# Each worker keeps the ids of about this many characters of words, some 25 MB, and starts anew then.
MAX_CACHED_CHARS = 1 << 20
GROUP_BYTES = 1 << 19
# A space before white space, of which cutting at every space could split a run.
SPACE_THEN_SPACE = r" [\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable ones for themselves."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def gathered(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts``, end to end."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


class BytePairs:
    """A vocabulary with its merges, read from the text of a tokenizer's JSON file."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        vocabulary, merges = model["model"]["vocab"], model["model"]["merges"]
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        texts = [b""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for token, number in vocabulary.items():
            if token not in self.special:
                texts[number] = bytes(letters[c] for c in token)
        for token, number in self.special.items():
            texts[number] = token.encode()
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.lengths = np.array([len(t) for t in texts])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.first = np.array([vocabulary[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])])
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        keys = np.array([vocabulary[a] * len(self.lengths) + vocabulary[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in pairs])
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.irregular = "|".join([SPACE_THEN_SPACE, *(re.escape(t) for t in self.special)])
        self.cache: dict[str | tuple[str], bytes] = {}
        self.cached_chars = 0

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place of each pair in the merge list, or _NO_RANK."""
        keys = left * len(self.lengths) + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], _NO_RANK)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all pieces, end to end, and where each piece's begin and end."""
        symbols = self.first[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        piece = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        ranks = np.full(len(symbols), _NO_RANK)
        pairs = np.flatnonzero(piece[:-1] == piece[1:])
        ranks[pairs] = self._rank(symbols[pairs], symbols[pairs + 1])
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(piece, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(piece)))
            keep = lowest != _NO_RANK
            done.append((piece[~keep], symbols[~keep]))
            chosen = np.flatnonzero((ranks == lowest) & keep)
            # In a run of one symbol every pair is the lowest; only each second one can merge.
            run = np.flatnonzero(np.diff(chosen, prepend=-2) != 1)
            chosen = chosen[(np.arange(len(chosen)) - np.repeat(run, np.diff(run, append=len(chosen)))) % 2 == 0]
            symbols[chosen] = self.merged[ranks[chosen]]
            keep[chosen + 1] = False
            at = np.cumsum(keep)[chosen] - 1
            symbols, piece, ranks = symbols[keep], piece[keep], ranks[keep]
            # Only pairs with a merged symbol have changed.
            at = np.concatenate([at, at[at > 0] - 1])
            ranks[at] = _NO_RANK
            at = at[at + 1 < len(piece)]
            at = at[piece[at] == piece[at + 1]]
            ranks[at] = self._rank(symbols[at], symbols[at + 1])
        if not done:
            return np.zeros(0, np.int64), np.zeros(len(pieces) + 1, np.int64)
        owner, tokens = (np.concatenate(c) for c in zip(*done))
        ends = np.cumsum(np.bincount(owner, minlength=len(pieces)))
        return tokens[np.argsort(owner, kind="stable")], np.concatenate([[0], ends])

    def _ids(self, words: list) -> list[bytes]:
        """The ids of each word (see ``cut``), from the cache where it has them."""
        if self.cached_chars > MAX_CACHED_CHARS:
            self.cache, self.cached_chars = {}, 0
        new = list(set(words).difference(self.cache))
        if new:
            found = [PIECES.findall(" " + w if isinstance(w, str) else w[0]) for w in new]
            pieces = list(set().union(*found))
            tokens, ends = self.merge([p.encode() for p in pieces])
            tokens, ends = tokens.astype("<u4").tobytes(), (4 * ends).tolist()
            ids = {p: tokens[a:b] for p, a, b in zip(pieces, ends, ends[1:])}
            self.cache.update((w, b"".join(map(ids.__getitem__, parts))) for w, parts in zip(new, found))
            self.cache.update(((t,), np.uint32(i).tobytes()) for t, i in self.special.items())
            self.cached_chars += sum(len(w) if isinstance(w, str) else len(w[0]) for w in new)
        return list(map(self.cache.__getitem__, words))

    def cut(self, text: str) -> list:
        """The text cut at each space before a word, where a piece always ends.

        These spaces are left out. What begins the text or follows a special token has none and
        stands in a tuple, and so do special tokens.
        """
        out = []
        for part in self.split.split(text) if self.split else [text]:
            words = [part] if part in self.special else CUTS.split(part)
            out += [(words[0],), *words[1:]]
        return out

    def _encode_group(self, texts: pa.Array) -> list[bytes]:
        irregular = pc.match_substring_regex(texts, self.irregular)
        words = pc.split_pattern(pc.if_else(irregular, "", texts), " ")
        first, words = words.offsets.to_numpy(), words.flatten()
        coded = words.dictionary_encode()
        distinct, codes = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy().copy()
        codes[first[:-1]] = np.arange(len(distinct), len(distinct) + len(texts))
        ids = self._ids(distinct + [(w,) for w in words.take(pa.array(first[:-1])).to_pylist()])
        lengths = np.array([len(i) for i in ids]) // 4
        starts = np.cumsum(lengths) - lengths
        tokens = gathered(np.frombuffer(b"".join(ids), "<u4"), starts[codes], lengths[codes]).tobytes()
        ends = (4 * np.concatenate([[0], np.cumsum(lengths[codes])])[first]).tolist()
        out = [tokens[a:b] for a, b in zip(ends, ends[1:])]
        for i in np.flatnonzero(irregular.to_numpy(zero_copy_only=False)):
            out[i] = b"".join(self._ids(self.cut(texts[i].as_py())))
        return out

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        texts, out = texts.fill_null(""), []
        ends, start = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64), 0
        while start < len(texts):
            limit = GROUP_BYTES + (ends[start - 1] if start else 0)
            stop = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
            out += self._encode_group(texts[start:stop])
            start = stop
        return pa.array(out, pa.binary())

    def decode(self, ids: bytes) -> str:
        tokens = np.frombuffer(ids, dtype="<u4")
        return gathered(self.bytes, self.starts[tokens], self.lengths[tokens]).tobytes().decode("utf-8", "replace")

    def decode_all(self, ids: pa.Array) -> pa.Array:
        return pa.array([None if i is None else self.decode(i) for i in ids.to_pylist()], pa.string())


@lru_cache(maxsize=1)
def _model(digest: str, definition) -> BytePairs:
    return BytePairs(definition.value)


class _Shared:
    """A definition broadcast to the workers, each of which builds its model once."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            text = file.read()
        self.digest = hashlib.sha256(text.encode()).hexdigest()
        self.text = spark.sparkContext.broadcast(text)

    def __call__(self) -> BytePairs:
        return _model(self.digest, self.text)


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, n_tokens and ids of every text; a null text counts as empty.

    ``ids`` holds little-endian unsigned 32-bit integers. Special tokens in a text are read as
    such; none are added. ``tokenizer_path`` is the JSON file of a byte-level BPE tokenizer, on
    the machine that runs the driver.
    """
    model = _Shared(docs.sparkSession, tokenizer_path)

    @F.arrow_udf(T.BinaryType())
    def encode(texts: pa.Array) -> pa.Array:
        return model().encode(texts)

    ids = docs.select("doc_id", encode("text").alias("ids"))
    return ids.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """The columns of ``encoded`` and the ``text`` that its ``ids`` stand for, special tokens included."""
    model = _Shared(encoded.sparkSession, tokenizer_path)

    @F.arrow_udf(T.StringType())
    def decode(ids: pa.Array) -> pa.Array:
        return model().decode_all(ids)

    return encoded.withColumn("text", decode("ids"))


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, n_tokens, ids and decoded text of every text, each encoded only once.

    The same as ``decode_ids(encode_texts(docs))``, which Spark would plan with a second encoding.
    Repeated rows each give a row, an empty table gives an empty one, and other columns are ignored.
    """
    model = _Shared(docs.sparkSession, tokenizer_path)

    @F.arrow_udf(T.StructType().add("ids", T.BinaryType()).add("text", T.StringType()))
    def both(texts: pa.Array) -> pa.Array:
        ids = model().encode(texts)
        return pa.StructArray.from_arrays([ids, model().decode_all(ids)], ["ids", "text"])

    found = docs.select("doc_id", both("text").alias("both"))
    return found.select("doc_id", (F.length("both.ids") / 4).cast("long").alias("n_tokens"), "both.ids", "both.text")
