"""The corpus pipeline: from raw documents to encoded training texts.

Each stage takes what the one before kept, stored as Parquet, and drops documents by one operator;
the last one encodes those that remain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from indicator_lake.llm.decontaminate import contaminated
from indicator_lake.llm.exact_dedup import exact_duplicates
from indicator_lake.llm.jaccard_join import near_duplicates
from indicator_lake.llm.jobs import bpe_round_trip
from indicator_lake.llm.quality import quality_scores
from indicator_lake.llm.storage import keep_keys, stored
from indicator_lake.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` with all its columns, less those whose doc_id is in ``dropped``."""
    return keep_keys(docs, stored(dropped.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return _without(docs, quality_scores(docs, read_table(spark, sf_dir, "labels")).where("predicted = 0"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return _without(docs, exact_duplicates(docs).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest doc_id."""
    return _without(docs, near_duplicates(docs).where("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return _without(docs, contaminated(docs, read_table(spark, sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of the encoded documents."""
    return bpe_round_trip(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("exact_duplicates", drop_exact_duplicates),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a table folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
