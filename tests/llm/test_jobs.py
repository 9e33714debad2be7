"""The corpus jobs over a table folder with odd rows: their columns, digests and counts."""

from __future__ import annotations

import hashlib
import os

import duckdb
import numpy as np
import pytest

from indicator_lake.llm import jobs, personal_data


@pytest.fixture(scope="module")
def texts(odd_dir):
    return {i: t or "" for i, t in duckdb.sql(f"SELECT doc_id, text FROM '{odd_dir}/documents.parquet'").fetchall()}


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_found_personal_data(spark, odd_dir, texts):
    rows = jobs.found_personal_data(spark, odd_dir)
    assert rows.columns == ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
    got = {r.doc_id: r for r in rows.collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        known = personal_data.known_spans(text)
        listed = ["{}:{}:{}".format(*s) for s in known]
        assert got[i].base_sha256 == sha256(",".join(listed).encode()) and set(listed) <= set(got[i].spans.split(",")) | {""}
        assert tuple(got[i])[1:5] == tuple(sum(s[0] == k for s in known) for k in personal_data.KINDS)


def test_columns_of_rankings(spark, odd_dir):
    assert jobs.ranked_documents(spark, odd_dir).dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    kinds = dict(jobs.collocations(spark, odd_dir).dtypes)
    assert kinds == {"lang": "string", "phrase": "string"} | dict.fromkeys(("rank", "a", "l", "r", "n", "score"), "bigint")
