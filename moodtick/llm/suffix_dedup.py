"""Remove byte strings that repeat anywhere in a corpus, or all copies but the first.

The method is the longest-previous-factor array: in suffix order, the neighbours
that stand earlier in the corpus tell how long a text repeats what came before.
Only matches of at least one window count here, so the suffixes are ordered by a
fingerprint of their first window of bytes: equal beginnings stand together, and
Spark sorts them by range without moving the texts behind them.

Most suffixes are settled before that.  Landmarks are places that the bytes
themselves pick, so copies have the same ones.  Neighbouring windows mostly share
their first and last landmark, and with them the string in between, their span.  A
span that occurs once rules out its windows.  A span that always stands in the same
surroundings settles them as repeated.  Only the windows of spans that occur in
different surroundings are sorted: those near the ends of a copied passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtick.llm import chunks
from moodtick.llm.words import mix, text_bytes
from moodtick.session import freeze

LANDMARK_EVERY = 64
GRAM = 8
SEGMENT = 1 << 20
BASE = 0xD1342543DE82EF95

SPANS = "chunk int, key long, twice boolean, around long"
KEYS = "chunk int, key long, twice boolean, place long"


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _grams(raw: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each segment its start and a number for every 8 bytes in it and ``reach`` beyond."""
    for low in range(0, len(raw), SEGMENT):
        part = np.concatenate([raw[low:low + SEGMENT + reach + GRAM], np.zeros(GRAM, np.uint8)])
        yield low, mix(np.ndarray(len(part) - GRAM, "<u8", part, strides=(1,)).astype(np.uint64))


def _string_keys(raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A fingerprint of each string of at least 8 bytes, given by ascending starts."""
    keys = np.empty(len(starts), np.uint64)
    if not len(starts):
        return keys
    reach = int(lengths.max())
    count = min(len(raw), SEGMENT) + reach + 2 * GRAM
    powers, inverse = _powers(BASE, count), _powers(pow(BASE, -1, 1 << 64), count)
    for low, grams in _grams(raw, reach):
        own = slice(*np.searchsorted(starts, [low, low + SEGMENT]))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(grams * powers[:len(grams)])])
        start = starts[own] - low
        part = (sums[start + lengths[own] - GRAM + 1] - sums[start]) * inverse[start]
        keys[own] = mix(part ^ lengths[own].astype(np.uint64) * np.uint64(BASE))
    return keys


def _covered(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Mask of the places in any of the ranges; ranges that end before they start are empty."""
    edges = np.zeros(size + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.maximum(starts, stops), -1)
    return np.cumsum(edges[:-1], out=edges[:-1]) > 0


def _count_before(mask: np.ndarray, places: np.ndarray) -> np.ndarray:
    """How many marks of the mask stand before each place."""
    sums = np.zeros(len(mask) + 1, np.int32)
    np.cumsum(mask, out=sums[1:])
    return sums[places].astype(np.int64)


class _Chunk:
    """The texts of a chunk as one run of bytes, with its windows grouped by their span.

    Group ``i`` has the windows that start from ``starts[i]`` up to ``stops[i]``.
    """

    def __init__(self, table: pa.Table, window: int, keep_first: bool):
        self.table = table.sort_by("place") if keep_first else table
        self.number = table.column("chunk")[0].as_py()
        self.window, self.keep_first = window, keep_first
        self.raw, self.offsets = text_bytes(self.table.column("text"))
        picked = [low + np.flatnonzero(grams[:SEGMENT] < np.uint64((1 << 64) // LANDMARK_EVERY))
                  for low, grams in _grams(self.raw, 0)]
        places = np.concatenate(picked) if picked else np.zeros(0, np.int64)
        long_enough = np.diff(self.offsets) >= window
        begins, ends = self.offsets[:-1][long_enough], self.offsets[1:][long_enough] - window + 1
        # Another landmark becomes the first one, or the last one, of the windows from here on.
        turns = np.unique(np.concatenate([begins, places + 1, places + GRAM - window]))
        text = np.searchsorted(begins, turns, side="right") - 1
        inside = (text >= 0) & (turns < np.append(ends, 0)[text])
        self.starts = turns[inside]
        self.stops = np.minimum(np.append(self.starts[1:], len(self.raw)), ends[text[inside]])
        first = np.searchsorted(places, self.starts)
        last = np.searchsorted(places, self.starts + window - GRAM, side="right") - 1
        self.marked = first <= last
        first, last = first[self.marked], last[self.marked]
        self.span_keys = _string_keys(self.raw, places[first], places[last] + GRAM - places[first])

    def spans(self) -> pa.Table:
        """The chunk's distinct spans, whether it holds one twice, and a key of all bytes
        that the span's windows cover: null if they differ, or if the earliest copy stays
        and the windows have to be compared one by one."""
        starts = self.starts[self.marked]
        around = _string_keys(self.raw, starts, self.stops[self.marked] - starts + self.window - 1)
        order = np.argsort(self.span_keys)
        keys, around = self.span_keys[order], around[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        differ = np.minimum.reduceat(around, first) != np.maximum.reduceat(around, first) if len(first) else first > 0
        return pa.table({"chunk": pa.array(np.full(len(first), self.number, np.int32)),
                         "key": pa.array(keys[first].view(np.int64)),
                         "twice": pa.array(np.diff(np.append(first, len(keys))) > 1),
                         "around": pa.array(around[first].view(np.int64), mask=differ | self.keep_first)})

    def rows(self, keys: np.ndarray, starts: np.ndarray) -> pa.Table:
        """The chunk's distinct windows, whether it holds one twice, and the place of the first text with it."""
        distinct, first, counts = np.unique(keys, return_index=True, return_counts=True)
        order = np.zeros(len(distinct), np.int64)
        if self.keep_first:
            text = np.searchsorted(self.offsets, starts[first], side="right") - 1
            order = self.table.column("place").to_numpy()[text]
        return pa.table({"chunk": pa.array(np.full(len(distinct), self.number, np.int32)),
                         "key": pa.array(distinct.view(np.int64)), "twice": pa.array(counts > 1),
                         "place": pa.array(order, pa.int64())})

    def open_windows(self, settled: np.ndarray, mixed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Mask of the windows that ``settled`` spans show to repeat, and the starts and
        keys of those to compare: windows of ``mixed`` spans and windows without a landmark."""
        repeat, compare = np.zeros(len(self.starts), bool), ~self.marked
        repeat[self.marked] = chunks.among(self.span_keys, settled)
        compare[self.marked] = chunks.among(self.span_keys, mixed)
        known, open_ = (_covered(len(self.raw), self.starts[group], self.stops[group]) for group in (repeat, compare))
        starts = np.flatnonzero(open_)
        return known, starts, _string_keys(self.raw, starts, np.broadcast_to(self.window, len(starts)))

    def without(self, windows: np.ndarray, id_col: str) -> pa.Table:
        """The texts' bytes outside the windows that start at the marked places."""
        sums = np.zeros(self.window + len(windows), np.int32)
        np.cumsum(windows, out=sums[self.window:])
        gone = sums[self.window:] > sums[:len(windows)]
        before = np.concatenate([[False], gone[:-1]])
        before[self.offsets[:-1][self.offsets[:-1] < len(gone)]] = False
        removed, spans = (_count_before(mask, self.offsets) for mask in (gone, gone & ~before))
        kept = pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, [
            None, pa.py_buffer(self.offsets.astype(np.int64) - removed), pa.py_buffer(self.raw[~gone])])
        return pa.table({id_col: self.table.column(id_col), "kept": kept.cast(pa.binary()),
                         "n_bytes": pa.array(np.diff(self.offsets), pa.int64()),
                         "n_removed": pa.array(np.diff(removed), pa.int64()),
                         "n_spans": pa.array(np.diff(spans), pa.int64())})


def _repeated_spans(spans: DataFrame) -> DataFrame:
    """The spans that a chunk shares or holds twice, and whether their surroundings are mixed."""
    equal = Window.partitionBy("key")
    around = F.col("around")
    same = (F.count(around).over(equal) == F.col("holders")) & (F.min(around).over(equal) == F.max(around).over(equal))
    found = (spans.withColumn("holders", F.count(F.lit(1)).over(equal))
             .withColumn("mark", ~F.coalesce(same, F.lit(False)))
             .where((F.col("holders") > 1) | F.col("twice")))
    return freeze(found.select("chunk", "key", "mark"), "shared-spans")


def _repeated_windows(keys: DataFrame) -> DataFrame:
    """The windows that a chunk shares or holds twice, and whether it has the earliest one."""
    equal = Window.partitionBy("key")
    own = F.struct("place", "chunk")
    found = (keys.withColumn("holders", F.count(F.lit(1)).over(equal))
             .withColumn("mark", F.min(own).over(equal) == own)
             .where((F.col("holders") > 1) | F.col("twice")))
    return freeze(found.select("chunk", "key", "mark"), "shared-windows")


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          window: int = 400, keep_first: bool = True) -> DataFrame:
    """Each document's UTF-8 bytes without those that lie in a repeated window.

    A window is ``window`` (at least 8) consecutive bytes of one document; it repeats
    if the same bytes also start at any other place, in the same document or another,
    overlapping or not.  With ``keep_first`` the earliest copy stays: the one in the
    document with the smallest ``id_col``, a whole number, null before all.  Without
    it all copies go.  Windows are judged on the input, not on what is left.

    Returns ``id_col``, ``kept`` (bytes: a cut may split a character), ``n_bytes``,
    ``n_removed`` and ``n_spans``, the removed runs; one row per input row, other
    columns ignored.  Null and empty texts have no bytes.  Rows that repeat an id are
    separate documents.
    """
    place = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))) if keep_first else F.lit(0).cast("long")
    renamed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), place.alias("place"))
    dealt, _ = chunks.deal(renamed, "text", "id", "place")
    by_chunk = dealt.groupBy("chunk")

    def spans(table: pa.Table) -> pa.Table:
        return _Chunk(table, window, keep_first).spans()

    def told(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """The keys without the mark, and those with it."""
        return tuple(np.sort(answers.filter(pa.compute.equal(answers.column("mark"), mark)).column("key")
                             .to_numpy().view(np.uint64)) for mark in (False, True))

    def ask(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return pa.table({"chunk": [], "key": [], "twice": [], "place": []})
        chunk = _Chunk(table, window, keep_first)
        _, starts, keys = chunk.open_windows(*told(answers))
        return chunk.rows(keys, starts)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = _Chunk(table, window, keep_first)
        by_round = [answers.filter(pa.compute.equal(answers.column("round"), r)) for r in (0, 1)]
        windows, starts, keys = chunk.open_windows(*told(by_round[0]))
        later, earliest = told(by_round[1])
        again = chunks.among(keys, later) | chunks.among(keys, earliest)
        if keep_first:
            distinct, first = np.unique(keys, return_index=True)
            again[first[chunks.among(distinct, earliest)]] = False
        windows[starts[again]] = True
        return chunk.without(windows, "id")

    marks = _repeated_spans(by_chunk.applyInArrow(spans, SPANS))
    copies = _repeated_windows(by_chunk.cogroup(marks.groupBy("chunk")).applyInArrow(ask, KEYS))
    answers = marks.withColumn("round", F.lit(0)).unionByName(copies.withColumn("round", F.lit(1)))
    kind = docs.schema[id_col].dataType.simpleString()
    left = by_chunk.cogroup(answers.groupBy("chunk")).applyInArrow(
        remove, f"id {kind}, kept binary, n_bytes long, n_removed long, n_spans long")
    return left.withColumnRenamed("id", id_col)
