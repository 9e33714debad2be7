"""Exact duplicates by an exchange of compressed fingerprints.

Only texts whose fingerprint occurs elsewhere are compared as whole texts; all others are known
to be unique from a few bytes each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicator_lake.llm.exchange import repeated_mask, with_replies
from indicator_lake.llm.storage import keep_keys, stored

PACKET_ROWS = 1 << 18
_DIGEST = 32


def _fingerprints(digests: np.ndarray) -> np.ndarray:
    return digests[:, :8].copy().view(np.uint64).ravel()


def _pack(batches):
    """One row per up to PACKET_ROWS documents of a task: their ids, digests and fingerprints."""
    ids, digests, count, part = [], [], 0, TaskContext.get().partitionId() << 32

    def packet(number):
        found = np.frombuffer(b"".join(digests), dtype=np.uint8).reshape(-1, _DIGEST)
        column = pa.chunked_array(ids).combine_chunks()
        return pa.RecordBatch.from_arrays(
            [
                pa.array([number], pa.int64()),
                pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column),
                pa.array([found.tobytes()], pa.binary()),
                pa.array([np.unique(_fingerprints(found)).tobytes()], pa.binary()),
            ],
            ["packet", "ids", "digests", "hashes"],
        )

    for batch in batches:
        ids.append(batch["doc_id"])
        digests.extend(batch["digest"].to_pylist())
        count += len(batch)
        if count >= PACKET_ROWS:
            yield packet(part)
            ids, digests, count, part = [], [], 0, part + 1
    if count:
        yield packet(part)


def _unpack(batches):
    """One row per document: its digest and whether its fingerprint occurs more than once."""
    for batch in batches:
        for i in range(len(batch)):
            digests = np.frombuffer(batch["digests"][i].as_py(), np.uint8).reshape(-1, _DIGEST)
            values, at, counts = np.unique(_fingerprints(digests), return_inverse=True, return_counts=True)
            repeated = repeated_mask(batch["replies"][i].as_py()) | (counts > 1)
            ids = batch["ids"][i].values
            suspect = repeated[at] & ids.is_valid().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [
                    ids,
                    pa.array([d.tobytes().hex() for d in digests], pa.string()),
                    pa.array(suspect),
                ],
                ["doc_id", "text_sha256", "suspect"],
            )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every document, which document stays for its text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Texts are equal when their
    bytes are; a null text counts as empty. Of equal texts the largest doc_id stays. Returns
    doc_id, keep_id, group_size, kept and text_sha256, one row per input row. Rows without a
    doc_id are always kept, as groups of one. Rows that repeat a doc_id share its decision. An
    empty table gives an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    id_type = docs.schema["doc_id"].dataType
    digests = docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"))
    packets = stored(
        digests.mapInArrow(
            _pack,
            T.StructType()
            .add("packet", T.LongType())
            .add("ids", T.ArrayType(id_type))
            .add("digests", T.BinaryType())
            .add("hashes", T.BinaryType()),
        ),
        "fingerprints",
    )
    total = packets.agg(F.sum(F.size("ids"))).first()[0] or 0
    rows = stored(
        with_replies(packets, total)
        .select("ids", "digests", "replies")
        .mapInArrow(
            _unpack,
            T.StructType()
            .add("doc_id", id_type)
            .add("text_sha256", T.StringType())
            .add("suspect", T.BooleanType()),
        ),
        "suspects",
    )
    suspects = rows.where("suspect").select("doc_id")
    groups = (
        keep_keys(docs.select("doc_id", text.alias("text")), suspects, "doc_id")
        .groupBy("text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select(F.sha2("text", 256).alias("text_sha256"), F.lit(True).alias("suspect"), "keep_id", "group_size")
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return rows.join(groups, ["text_sha256", "suspect"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(keep_id == F.col("doc_id"), F.lit(True)).alias("kept"),
        "text_sha256",
    )
