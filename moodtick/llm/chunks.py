"""Ask questions about values spread over all texts without moving the texts.

Texts are dealt into chunks of a few megabytes.  A chunk sends the distinct
64-bit keys of its words or windows, sorted and cut by key range, to buckets; a
bucket sees every chunk's keys of its range and answers each chunk.  Keys are
distinct per chunk before they are sent, so a passage that a third of all texts
share costs a bucket one key per chunk, never one per text.  Both numbers grow
with the input, so the memory of a task does not.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 8 << 20
BUCKET_BYTES = 16 << 20


def deal(docs: DataFrame, text_col: str, *keep: str) -> tuple[DataFrame, int]:
    """The kept columns, ``text`` and ``chunk``, and the number of buckets.

    One aggregation over the text column gives the size that both the chunk and
    the bucket count follow.
    """
    size = docs.agg(F.sum(F.octet_length(F.col(text_col)))).first()[0] or 0
    chunks = size // CHUNK_BYTES + 1
    columns = [F.col(c) for c in keep] + [F.col(text_col).alias("text")]
    dealt = docs.select(*columns).withColumn(
        "chunk", F.pmod(F.xxhash64(*keep, "text"), F.lit(chunks)).cast("int"))
    return dealt, size // BUCKET_BYTES + 1


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each key: equal ranges of the upper half of the key."""
    return (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)


def cut(owners: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's part begins in ascending bucket numbers, and the end."""
    return np.searchsorted(owners, np.arange(buckets + 1, dtype=np.uint64))


def pack_bits(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def unpack_bits(packed: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=count).astype(bool)


def among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values
