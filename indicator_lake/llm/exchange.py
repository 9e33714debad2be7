"""Finding hashes that more than one packet of rows holds, by a compressed exchange.

Each packet sends its sorted distinct 64-bit hashes, Golomb-Rice coded, to the owners of their
ranges. An owner answers every packet with a bitmap of the hashes that it has seen in another
packet too. About five bytes travel per hash, and a hash that millions of rows share travels
once per packet.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OWNED_HASHES = 1 << 19
BROADCAST_BITS = 1 << 28
_U = np.uint64


def encode(values: np.ndarray, base: int) -> bytes:
    """Sorted distinct hashes of at least ``base`` as Golomb-Rice codes of their gaps.

    The unary quotients come first and the fixed-width remainders after them, so that both
    decode without a loop.
    """
    gaps = np.diff(values, prepend=_U(base))
    width = max(0, int(gaps.mean()).bit_length() - 1) if len(gaps) else 0
    ends = np.cumsum((gaps >> _U(width)) + _U(1)).astype(np.int64)
    unary = np.zeros(ends[-1] if len(ends) else 0, dtype=np.uint8)
    unary[ends - 1] = 1
    unary = np.packbits(unary)
    rest = np.empty((len(gaps), width), dtype=np.uint8)
    for k in range(width):
        rest[:, k] = (gaps >> _U(k)) & _U(1)
    head = np.array([width, len(unary)], dtype=np.uint32)
    return head.tobytes() + unary.tobytes() + np.packbits(rest).tobytes()


def decode(code: bytes, count: int, base: int) -> np.ndarray:
    """The ``count`` hashes that ``encode`` packed."""
    width, length = map(int, np.frombuffer(code, dtype=np.uint32, count=2))
    data = np.frombuffer(code, dtype=np.uint8, offset=8)
    ends = np.flatnonzero(np.unpackbits(data[:length]))[:count] + 1
    gaps = (np.diff(ends, prepend=0) - 1).astype(_U) << _U(width)
    bits = np.unpackbits(data[length:], count=count * width).reshape(count, width)
    for k in range(width):
        gaps |= bits[:, k].astype(_U) << _U(k)
    return np.cumsum(gaps, dtype=_U) + _U(base)


def with_replies(packets: DataFrame, total: int) -> DataFrame:
    """``packets`` with a column ``replies`` that ``repeated_mask`` turns into a mask.

    ``packets`` is a stored table with ``packet`` (a unique number) and ``hashes`` (the sorted
    distinct unsigned 64-bit hashes, little-endian). ``total`` is about the number of hashes of
    all packets: it sets how many owners share the work, and whether the replies, a bit for each
    hash, are small enough to be broadcast.
    """
    owners = max(1, -(-total // OWNED_HASHES))
    share = -(-(1 << 64) // owners)

    def send(batches):
        for batch in batches:
            rows = []
            for packet, hashes in zip(batch["packet"].to_pylist(), batch["hashes"].to_pylist()):
                values = np.frombuffer(hashes, dtype=_U)
                cuts = np.searchsorted(values, np.array([i * share for i in range(1, owners)], dtype=_U))
                for owner, part in enumerate(np.split(values, cuts)):
                    if len(part):
                        rows.append((owner, packet, len(part), encode(part, owner * share)))
            columns = list(zip(*rows)) or [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds)], ["owner", "packet", "n", "code"]
            )

    def answer(messages: pd.DataFrame) -> pd.DataFrame:
        base = int(messages.owner.iloc[0]) * share
        parts = [decode(c, n, base) for c, n in zip(messages.code, messages.n)]
        found, counts = np.unique(np.concatenate(parts), return_counts=True)
        found = np.append(found[counts > 1], _U(0))
        bits = [np.packbits(found[np.searchsorted(found[:-1], p)] == p).tobytes() for p in parts]
        return messages[["packet", "owner", "n"]].assign(bits=bits)

    replies = (
        packets.select("packet", "hashes")
        .mapInArrow(send, "owner long, packet long, n long, code binary")
        .groupBy("owner")
        .applyInPandas(answer, "packet long, owner long, n long, bits binary")
        .groupBy("packet")
        .agg(F.sort_array(F.collect_list(F.struct("owner", "n", "bits"))).alias("replies"))
    )
    return packets.join(F.broadcast(replies) if total <= BROADCAST_BITS else replies, "packet", "left")


def repeated_mask(replies: list[dict] | None) -> np.ndarray:
    """For each hash of a packet, in order, whether another packet holds it too."""
    parts = [np.unpackbits(np.frombuffer(r["bits"], np.uint8), count=r["n"]) for r in replies or ()]
    return np.concatenate([np.zeros(0, dtype=np.uint8), *parts]).astype(bool)
