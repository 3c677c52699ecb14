"""Remove passages that repeat word for word anywhere in a corpus.

Fixed-block anchors: every text is cut into non-overlapping blocks of about
half a window, which are the reference blocks.  Every window holds exactly one
whole block, so a window can only repeat if its block does.  Every rolling
position of every text probes the blocks; blocks hit from a second place are
extended to all windows around them, and those windows are compared exactly.
Overlapping repeated windows join into maximal repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtick.llm import chunks
from moodtick.llm.words import Words, hash_words, whole_windows, window_hashes

QUESTION = "bucket int, chunk int, keys binary, twice binary, asked binary"
ANSWER = "bucket int, chunk int, width int, repeated binary"
LOW_HALF = np.uint64(0xFFFFFFFF)


def _short_keys(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Keys cut to their bucket and lower half: enough to rule blocks out."""
    return chunks.bucket_of(keys, buckets) << np.uint64(32) | keys & LOW_HALF


def _blocks(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rolling block hashes, which are whole, and which are reference blocks."""
    size = (window + 1) // 2
    whole = whole_windows(words, size)
    return window_hashes(words.hashes, size), whole, whole & (words.places() % size == 0)


def _questions(chunk: int, keys: np.ndarray, asked: np.ndarray | None, buckets: int,
               kind: type) -> pa.Table:
    """One row per bucket with the chunk's distinct keys, whether the chunk holds
    a key twice, and whether it wants an answer (``asked``: those keys; null: all)."""
    distinct, counts = np.unique(keys, return_counts=True)
    wanted = np.ones(len(distinct), bool) if asked is None else chunks.among(distinct, np.unique(asked))
    owner = distinct >> np.uint64(32) if kind is np.uint32 else chunks.bucket_of(distinct, buckets)
    bounds = chunks.cut(owner, buckets)
    rows = [b for b in range(buckets) if bounds[b] < bounds[b + 1]]
    parts = [slice(bounds[b], bounds[b + 1]) for b in rows]
    return pa.table({
        "bucket": pa.array(rows, pa.int32()),
        "chunk": pa.array([chunk] * len(rows), pa.int32()),
        "keys": pa.array([distinct[p].astype(kind).tobytes() for p in parts], pa.binary()),
        "twice": pa.array([chunks.pack_bits(counts[p] > 1) for p in parts], pa.binary()),
        "asked": pa.array([chunks.pack_bits(wanted[p]) for p in parts], pa.binary()),
    })


def _answer(width: int, kind: type):
    """A bucket's answer to each chunk: one bit per asked key, set if it repeats."""

    def answer(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        keys = [np.frombuffer(r["keys"], kind) for r in rows]
        twice = [k[chunks.unpack_bits(r["twice"], len(k))] for k, r in zip(keys, rows)]
        ordered = np.sort(np.concatenate(keys))
        repeated = np.unique(np.concatenate([ordered[1:][ordered[1:] == ordered[:-1]], *twice]))
        bits = [chunks.pack_bits(chunks.among(k[chunks.unpack_bits(r["asked"], len(k))], repeated))
                for k, r in zip(keys, rows)]
        return pa.table({
            "bucket": table.column("bucket").cast(pa.int32()),
            "chunk": table.column("chunk").cast(pa.int32()),
            "width": pa.array([width] * len(rows), pa.int32()),
            "repeated": pa.array(bits, pa.binary()),
        })

    return answer


def _told(answers: pa.Table, width: int, keys: np.ndarray, buckets: int, short: bool) -> np.ndarray:
    """The asked keys that the buckets found repeated, from their bits in key order."""
    distinct = np.unique(keys)
    owner = distinct >> np.uint64(32) if short else chunks.bucket_of(distinct, buckets)
    bounds = chunks.cut(owner, buckets)
    flags = np.zeros(len(distinct), bool)
    for row in answers.to_pylist():
        if row["width"] == width:
            low, high = bounds[row["bucket"]], bounds[row["bucket"] + 1]
            flags[low:high] = chunks.unpack_bits(row["repeated"], high - low)
    return distinct[flags]


def _candidates(words: Words, answers: pa.Table, window: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the windows around blocks that repeat."""
    size = (window + 1) // 2
    blocks, _, reference = _blocks(words, window)
    keys = _short_keys(blocks, buckets)
    hit = reference.copy()
    hit[reference] = chunks.among(keys[reference], _told(answers, size, keys[reference], buckets, short=True))
    block_of = np.arange(len(keys)) + (-words.places()) % size
    inside = np.flatnonzero(whole_windows(words, window))
    inside = inside[hit[block_of[inside]]]
    return inside, window_hashes(words.hashes, window)[inside]


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 35) -> DataFrame:
    """Each document without the words that lie in a repeated window.

    A window is ``window`` (at least two) consecutive words of one document; it
    repeats if the same words also start at any other place, in the same
    document or another.  All occurrences go.  Windows are judged on the input
    texts, not on what is left.

    Returns ``id_col``, ``kept_text`` (the kept words joined by one space),
    ``n_words`` and ``n_removed``, one row per input row; other columns are
    ignored.  Null and empty texts have no words.  Rows that repeat an id are
    separate documents, so copies of one row repeat each other.
    """
    dealt, buckets = chunks.deal(docs, text_col, id_col)
    size = (window + 1) // 2

    def probe(table: pa.Table) -> pa.Table:
        words = hash_words(table.column("text"))
        blocks, whole, reference = _blocks(words, window)
        keys = _short_keys(blocks, buckets)
        return _questions(table.column("chunk")[0].as_py(), keys[whole], keys[reference], buckets, np.uint32)

    def extend(table: pa.Table, answers: pa.Table) -> pa.Table:
        _, hashes = _candidates(hash_words(table.column("text")), answers, window, buckets)
        return _questions(table.column("chunk")[0].as_py(), hashes, None, buckets, np.uint64)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        words = hash_words(table.column("text"))
        places, hashes = _candidates(words, answers, window, buckets)
        places = places[chunks.among(hashes, _told(answers, window, hashes, buckets, short=False))]
        edges = np.zeros(len(words.hashes) + window + 1, np.int32)
        edges[places] += 1
        edges[places + window] -= 1
        gone = np.cumsum(edges)[:len(words.hashes)] > 0
        sums = np.concatenate([[0], np.cumsum(gone)])
        removed = sums[words.first[1:]] - sums[words.first[:-1]]
        texts = []
        for i, text in enumerate(table.column("text")):
            own = (text.as_py() or "").encode().split()
            if removed[i]:
                kept = ~gone[words.first[i]:words.first[i + 1]]
                own = [own[k] for k in np.flatnonzero(kept)]
            texts.append(b" ".join(own).decode())
        return pa.table({
            id_col: table.column(id_col),
            "kept_text": pa.array(texts, pa.string()),
            "n_words": pa.array(words.counts, pa.int64()),
            "n_removed": pa.array(removed, pa.int64()),
        })

    by_chunk = dealt.groupBy("chunk")
    blocks = (by_chunk.applyInArrow(probe, QUESTION)
              .groupBy("bucket").applyInArrow(_answer(size, np.uint32), ANSWER))
    windows = (by_chunk.cogroup(blocks.groupBy("chunk")).applyInArrow(extend, QUESTION)
               .groupBy("bucket").applyInArrow(_answer(window, np.uint64), ANSWER))
    kind = docs.schema[id_col].dataType.simpleString()
    return by_chunk.cogroup(blocks.union(windows).groupBy("chunk")).applyInArrow(
        remove, f"`{id_col}` {kind}, kept_text string, n_words long, n_removed long")
