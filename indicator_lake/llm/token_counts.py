"""Token counts of whole texts under a unigram vocabulary.

The distinct words of many texts form a trie. Walking it in depth-first order, which is the order
of the sorted words, the best score of each prefix is computed once for all words that share it;
the number of tokens at a word's end is its count.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from os.path import commonprefix
from typing import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
MAX_CACHED_WORDS = 300_000
GROUP_CHARS = 1 << 22
UNKNOWN_PENALTY = 10.0


def piece_scores(model_path: str) -> dict[str, float]:
    """Pieces of a sentencepiece vocabulary with log-probabilities.

    A BPE vocabulary ranks its pieces by frequency without giving one; Zipf's law fills in the
    score, so that piece number r has a probability in proportion to 1 / r.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / r for r in range(1, len(pieces) + 1)))
    ranked = sorted(pieces, key=model.get_score, reverse=True)
    return {model.id_to_piece(i): -math.log(r) - total for r, i in enumerate(ranked, 1)}


def count_tokens(words: list[str], scores: Mapping[str, float]) -> dict[str, int]:
    """How many tokens the best segmentation of each word has.

    The highest sum of scores is best; of equal ones that with fewer tokens. A character that no
    piece covers costs one token for each of its bytes.
    """
    longest = max(map(len, scores), default=1)
    unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
    counts, path, last = {}, [(0.0, 0)], ""
    for word in sorted(words):
        del path[len(commonprefix((word, last))) + 1 :]
        for end in range(len(path), len(word) + 1):
            score, tokens = path[-1]
            best = (score + unknown, tokens - len(word[end - 1].encode()))
            for start in range(max(0, end - longest), end):
                piece = scores.get(word[start:end])
                if piece is not None:
                    best = max(best, (path[start][0] + piece, path[start][1] - 1))
            path.append(best)
        counts[word], last = -path[-1][1], word
    return counts


def token_counts(docs: DataFrame, scores: Mapping[str, float]) -> DataFrame:
    """doc_id and n_tokens of every document.

    Words are what white space separates, each with WORD_START before it. A null text and one
    without words have no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dict(scores))

    @F.pandas_udf(T.LongType())
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, int] = {}
        for texts in batches:
            out, group, size = [], [], 0
            texts = texts.fillna("").tolist()
            for i, text in enumerate(texts):
                group.append(text.split())
                size += len(text)
                if size > GROUP_CHARS or i == len(texts) - 1:
                    if len(known) > MAX_CACHED_WORDS:
                        known = {}
                    new = [WORD_START + w for w in set().union(*group) - known.keys()]
                    known.update((w[1:], n) for w, n in count_tokens(new, shared.value).items())
                    out.extend(sum(map(known.__getitem__, words)) for words in group)
                    group, size = [], 0
            yield pd.Series(out, dtype="int64")

    return docs.select("doc_id", count("text").alias("n_tokens"))
