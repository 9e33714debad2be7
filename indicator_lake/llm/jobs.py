"""Each corpus operator applied to the tables of a table folder.

``documents`` holds doc_id and text, ``labels`` holds doc_id and quality (0 or 1), ``benchmark``
holds item_id and text, and ``pages`` holds page_id, url and html.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicator_lake.llm import (
    bpe,
    decontaminate,
    exact_dedup,
    jaccard_join,
    lexical_search,
    licenses,
    personal_data,
    phrases,
    quality,
    secrets_scan,
    token_counts,
    url_filter,
)
from indicator_lake.llm.storage import stored
from indicator_lake.llm.url_filter import Rule
from indicator_lake.sources.tables import read_table

BPE_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def exact_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """For every document, which document stays for its text."""
    return exact_dedup.exact_duplicates(read_table(spark, table_dir, "documents"))


def near_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """The component of near-duplicate documents that every document belongs to."""
    return jaccard_join.near_duplicates(read_table(spark, table_dir, "documents"))


def judged_urls(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whether URL_RULES allow or block every page."""
    return url_filter.judge_urls(read_table(spark, table_dir, "pages"), URL_RULES)


def found_secrets(spark: SparkSession, table_dir: str) -> DataFrame:
    """The secrets of every document: counts by kind, a digest of the known forms, and all spans."""
    found = secrets_scan.find_secrets(read_table(spark, table_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != "random")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    *base, random = [count(kind) for kind in secrets_scan.KINDS]
    return found.select(
        "doc_id",
        *base,
        F.sha2(secrets_scan.listed(known), 256).alias("base_sha256"),
        secrets_scan.listed(F.col("spans")).alias("spans"),
        random,
    )


def encoded_texts(spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded by a byte-level BPE and decoded again, as digests."""
    return bpe_round_trip(read_table(spark, table_dir, "documents"), tokenizer_dir)


def bpe_round_trip(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id, n_tokens and digests of the ids and of the decoded text of every document.

    The digests are stored at once, so that workers get the texts in small batches.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], BPE_FILE)
    digests = bpe.round_trip(docs, path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )
    return stored(digests, "encoded")


def counted_tokens(spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many tokens every document has under a unigram vocabulary."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECES_FILE)
    return token_counts.token_counts(read_table(spark, table_dir, "documents"), token_counts.piece_scores(path))


def contaminated_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """The benchmark items that documents contain."""
    tables = (read_table(spark, table_dir, name) for name in ("documents", "benchmark"))
    return decontaminate.contaminated(*tables)


def quality_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    tables = (read_table(spark, table_dir, name) for name in ("documents", "labels"))
    return quality.quality_scores(*tables)


def licence_notices(spark: SparkSession, table_dir: str) -> DataFrame:
    """The licence notices in all documents."""
    return licenses.licence_notices(read_table(spark, table_dir, "documents"))


def ranked_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """The documents that best match the words of every benchmark item."""
    tables = (read_table(spark, table_dir, name) for name in ("documents", "benchmark"))
    return lexical_search.ranked_documents(*tables)


def collocations(spark: SparkSession, table_dir: str) -> DataFrame:
    """The phrases of each language whose words go together most."""
    return phrases.collocations(read_table(spark, table_dir, "documents"))


def found_personal_data(spark: SparkSession, table_dir: str) -> DataFrame:
    """The personal data of every document: counts and a digest of the known forms, and all spans."""
    found = personal_data.personal_data(read_table(spark, table_dir, "documents"))
    known = F.filter("spans", lambda s: s["known"])

    def count(kind: str):
        return F.size(F.filter(known, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    digest = F.sha2(personal_data.listed(known), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, personal_data.KINDS), digest, personal_data.listed(F.col("spans")).alias("spans"))
