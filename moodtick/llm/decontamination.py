"""Find benchmark items inside documents.

SimHash over windows: a document's windows of exactly an item's length are
fingerprinted and compared with the item's fingerprint; a document shorter than
the item is one window as a whole.  Fingerprints are cut into blocks; two fingerprints within the radius agree in at least one block up
to radius / blocks bits, so tables of near block values give every item within
the radius.  Those are verified by the exact similarity of their weighted
shingles.  Only windows that touch a shingle of some item are fingerprinted,
since any other window has similarity zero.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtick.llm.shingles import SHINGLE_WORDS
from moodtick.llm.words import Words, hash_words, parts, whole_windows, window_hashes

RADIUS = 20
BLOCK_BITS = 8
BLOCKS = 64 // BLOCK_BITS
PART_BYTES = 8 << 20
FILTER_BITS = 20

MATCHES = "array<struct<item_id: long, similarity: double, first_word: long, n_words: long>>"


def fingerprints(shingles: np.ndarray, per_window: int) -> np.ndarray:
    """SimHash of every run of ``per_window`` shingles; each occurrence counts once."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.zeros((len(bits) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=sums[1:])
    ones = sums[per_window:] - sums[:-per_window]
    return np.packbits(2 * ones > per_window, axis=1)


class FingerprintIndex:
    """Items of one length, found by fingerprint within ``RADIUS`` bits."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.items = items
        self.prints = np.concatenate([fingerprints(s, len(s)) for _, s in items])
        distance = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))
        near = distance <= RADIUS // BLOCKS
        self.tables = [near[:, self.prints[:, block]] for block in range(BLOCKS)]

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Window and item numbers of all fingerprints within the radius."""
        found = self.tables[0][prints[:, 0]]
        for block in range(1, BLOCKS):
            found = found | self.tables[block][prints[:, block]]
        windows, items = np.nonzero(found)
        apart = np.bitwise_count(prints[windows] ^ self.prints[items]).sum(axis=1)
        return windows[apart <= RADIUS], items[apart <= RADIUS]


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two shingle lists, each shingle weighted by its count."""
    a, b = Counter(a.tolist()), Counter(b.tolist())
    common = sum((a & b).values())
    return common / (a.total() + b.total() - common)


class Benchmark:
    """Part of a benchmark, ready to be found in documents."""

    def __init__(self, ids: list[int], texts: list[str], threshold: float):
        self.threshold = threshold
        words = hash_words(pa.array(texts, pa.string()), lower=True)
        shingles = window_hashes(words.hashes, SHINGLE_WORDS)
        by_length = defaultdict(list)
        self.short = defaultdict(lambda: defaultdict(list))
        for i, (item, count) in enumerate(zip(ids, words.counts)):
            if count >= SHINGLE_WORDS:
                low = words.first[i]
                by_length[int(count)].append((item, shingles[low:low + count - SHINGLE_WORDS + 1]))
            elif count:
                own = words.hashes[words.first[i]:words.first[i + 1]]
                self.short[int(count)][int(window_hashes(own, int(count))[0])].append(item)
        self.lengths = {n: FingerprintIndex(items) for n, items in by_length.items()}
        entries = [(int(s), n) for n, items in by_length.items() for _, own in items for s in own]
        self.lengths_of = defaultdict(set)
        for shingle, n in entries:
            self.lengths_of[shingle].add(n)
        self.known = np.array(sorted(self.lengths_of), np.uint64)
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.known >> np.uint64(64 - FILTER_BITS)] = True

    def search(self, texts: pa.Array) -> list[list[dict]]:
        """For each text, its best window for every item that it holds."""
        words = hash_words(texts, lower=True)
        shingles = window_hashes(words.hashes, SHINGLE_WORDS)
        hits = np.flatnonzero(self.filter[shingles >> np.uint64(64 - FILTER_BITS)])
        hits = hits[np.isin(shingles[hits], self.known)]
        hits = hits[whole_windows(words, SHINGLE_WORDS)[hits]]
        found = [[] for _ in range(len(texts))]
        owners = np.searchsorted(words.first, hits, side="right") - 1
        for text in np.unique(owners):
            low, high = words.first[text], words.first[text + 1]
            own = shingles[low:high - SHINGLE_WORDS + 1]
            found[text] = self._matches(own, hits[owners == text] - low)
        for count, items in self.short.items():
            self._add_short(words, count, items, found)
        return found

    @staticmethod
    def _add_short(words: Words, count: int, items: dict[int, list[int]], found: list[list[dict]]) -> None:
        """Add the items of ``count`` words, too few for a shingle, where all their words follow each other."""
        runs = window_hashes(words.hashes, count)
        places = np.flatnonzero(np.isin(runs, np.array(list(items), np.uint64)) & whole_windows(words, count))
        seen = set()
        for place, text in zip(places, np.searchsorted(words.first, places, side="right") - 1):
            run = int(runs[place])
            if (text, run) not in seen:
                seen.add((text, run))
                found[text] += [{"item_id": item, "similarity": 1.0, "first_word": int(place - words.first[text]),
                                 "n_words": count} for item in items[run]]
                found[text].sort(key=lambda match: match["item_id"])

    def _matches(self, shingles: np.ndarray, hits: np.ndarray) -> list[dict]:
        near = defaultdict(list)
        for hit in hits:
            for length in self.lengths_of[int(shingles[hit])]:
                near[length].append(hit)
        best = {}
        for length, places in near.items():
            wanted = length - SHINGLE_WORDS + 1
            per_window = min(wanted, len(shingles))
            if per_window / wanted < self.threshold:
                continue  # too short to be similar enough, whatever it holds
            starts = np.zeros(len(shingles) + 1, np.int32)
            np.add.at(starts, np.maximum(np.array(places) - per_window + 1, 0), 1)
            np.add.at(starts, np.array(places) + 1, -1)
            covered = np.flatnonzero(np.cumsum(starts)[:len(shingles) - per_window + 1])
            for run in np.split(covered, np.flatnonzero(np.diff(covered) > 1) + 1):
                self._verify(shingles, run[0], run[-1], per_window, self.lengths[length], best)
        return [best[item] for item in sorted(best)]

    def _verify(self, shingles: np.ndarray, low: int, high: int, per_window: int, index: FingerprintIndex,
                best: dict) -> None:
        windows, items = index.near(fingerprints(shingles[low:high + per_window], per_window))
        for window, number in zip(windows, items):
            item, wanted = index.items[number]
            start = int(low + window)
            similarity = weighted_similarity(shingles[start:start + per_window], wanted)
            if similarity >= self.threshold and similarity > best.get(item, {"similarity": 0})["similarity"]:
                best[item] = {"item_id": item, "similarity": similarity, "first_word": start,
                              "n_words": per_window + SHINGLE_WORDS - 1}


def _match_column(text: Column, rows: list, threshold: float) -> Column:
    ids, texts = [r[0] for r in rows], [r[1] for r in rows]
    ready = []

    @F.arrow_udf(MATCHES)
    def matches(column: pa.Array) -> pa.Array:
        if not ready:
            ready.append(Benchmark(ids, texts, threshold))
        found = [m for p in parts(column) for m in ready[0].search(column[p.start:p.stop])]
        return pa.array(found, pa.list_(pa.struct(
            [("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64()), ("n_words", pa.int64())])))

    return matches(text)


def benchmark_matches(text: Column, benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                      threshold: float = 0.8) -> Column:
    """The benchmark items that a text holds, as an array column.

    An item is held if some window of as many words, or the whole of a shorter
    text, has a similarity of at least ``threshold``: the Jaccard similarity of all runs of five words (A-Z
    folded to a-z), weighted by how often they occur.  Each item is reported
    once with its most similar window, the first of equals.  Null or empty
    texts hold nothing; items with a null id or without words are never found.
    An item of under five words is held if all its words follow each other.  Repeated ids count as one item.

    The benchmark goes to the tasks in parts of at most ``PART_BYTES`` of text,
    one column expression each, so any benchmark fits.
    """
    items = benchmark.select(F.col(id_col).cast("long").alias("i"), F.col(text_col).alias("t")).dropna()
    count = (items.agg(F.sum(F.octet_length("t"))).first()[0] or 0) // PART_BYTES + 1
    own = F.pmod(F.xxhash64("i"), F.lit(count))
    found = [_match_column(text, items.where(own == part).collect(), threshold) for part in range(count)]
    return F.concat(*found) if count > 1 else found[0]
