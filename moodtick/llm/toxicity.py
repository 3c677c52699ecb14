"""Toxicity scores from character n-grams weighted by naive Bayes ratios.

The features of a text are the distinct short and long byte runs (``NGRAM_BYTES``)
of its lower-cased UTF-8 text.  Each is scaled by the log ratio of its smoothed document counts in toxic
and clean texts, and a logistic regression is fitted on the scaled features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtick.llm.logistic import fit_logistic
from moodtick.llm.sampling import bounded_sample
from moodtick.llm.words import parts, text_bytes
from moodtick.session import freeze

NGRAM_BYTES = (5, 8)
HASH_BITS = 20
TRAINING_TEXTS = 20_000
COUNT_TASKS = 8
FEATURES = 1024
LEAST_EVIDENCE = 8.0
PENALTY = 3.0


def _hashes(raw: np.ndarray) -> list[np.ndarray]:
    """For each n-gram length, the hash of the n-gram at every byte of lower-cased text."""
    padded = np.zeros(len(raw) + 8, np.uint8)
    padded[:len(raw)] = np.where((raw >= 65) & (raw <= 90), raw + np.uint8(32), raw)
    runs = np.ndarray(len(raw), np.dtype("<u8"), padded.data, strides=(1,))
    found = []
    for size in NGRAM_BYTES:
        grams = (runs << np.uint64(64 - 8 * size)) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(32)
        grams *= np.uint64(0xD6E8FEB86659FD93)
        found.append((grams >> np.uint64(64 - HASH_BITS)).astype(np.int32))
    return found


def wanted_ngrams(column: pa.Array, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of the distinct n-grams of each text that are wanted."""
    raw, offsets = text_bytes(column)
    found = []
    for size, hashes in zip(NGRAM_BYTES, _hashes(raw)):
        places = np.flatnonzero(wanted[hashes])
        owners = np.searchsorted(offsets, places, side="right") - 1
        whole = places + size <= offsets[owners + 1]
        found.append(owners[whole] << HASH_BITS | hashes[places[whole]])
    distinct = np.unique(np.concatenate(found))
    return distinct >> HASH_BITS, distinct & ((1 << HASH_BITS) - 1)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per task: in how many toxic and clean texts each n-gram occurs."""
    counts, texts = np.zeros((2, 1 << HASH_BITS), np.int32), np.zeros(2, np.int64)
    last = np.zeros(1 << HASH_BITS, np.int32)
    for batch in batches:
        labels = batch.column("label").to_numpy()
        texts += np.bincount(labels, minlength=2)
        for part in parts(batch.column("text")):
            raw, offsets = text_bytes(batch.column("text")[part.start:part.stop])
            hashes = _hashes(raw)
            for label, low, high in zip(labels[part], offsets[:-1], offsets[1:]):
                own = np.concatenate([h[low:max(low, high - size + 1)] for size, h in zip(NGRAM_BYTES, hashes)])
                order = np.arange(len(own), dtype=np.int32)
                last[own] = order
                counts[label, own[last[own] == order]] += 1
    yield pa.record_batch({"texts": pa.array([texts.tobytes()], pa.binary()),
                           "counts": pa.array([counts.tobytes()], pa.binary())})


def _evidence(counts: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Log-likelihood gain of knowing the class for each n-gram's presence."""
    def term(observed, expected):
        return observed * np.log(np.maximum(observed, 1e-9) / np.maximum(expected, 1e-9))

    share = counts.sum(axis=0) / texts.sum()
    return 2 * sum(term(counts[k], share * texts[k]) + term(texts[k] - counts[k], (1 - share) * texts[k])
                   for k in (0, 1))


class ToxicityModel:
    """Scores texts from 0 to 1; build it with ``train_toxicity``."""

    def __init__(self, features: np.ndarray, weights: np.ndarray):
        self.number = np.full(1 << HASH_BITS, -1, np.int16)
        self.number[features] = np.arange(len(features))
        self.weights = weights

    @property
    def tells_apart(self) -> bool:
        """Whether the labels taught anything; if not, all texts score alike."""
        return len(self.weights) > 1

    def score(self, text: Column) -> Column:
        """The probability that a text is toxic; null and empty texts get the base rate."""
        number, weights = self.number, self.weights

        @F.arrow_udf("double")
        def score(column: pa.Array) -> pa.Array:
            wanted, scores = number >= 0, []
            for part in parts(column):
                owners, hashes = wanted_ngrams(column[part.start:part.stop], wanted)
                sums = np.bincount(owners, weights[number[hashes]], part.stop - part.start)
                scores.append(1 / (1 + np.exp(-np.clip(sums + weights[-1], -30, 30))))
            return pa.array(np.concatenate(scores) if scores else [], pa.float64())

        return score(text)


def train_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit on about ``TRAINING_TEXTS`` distinct labelled texts at most.

    Rows with a null text or a label other than 0 and 1 are left out, and a text
    given both labels counts as toxic.  With one class only, the model gives
    every text that class's smoothed rate.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
    rows = rows.where("text is not null and label in (0, 1)").groupBy("text").agg(F.max("label").alias("label"))
    rows = freeze(rows, "toxicity").repartition(COUNT_TASKS)
    counts, texts = np.zeros((2, 1 << HASH_BITS), np.int32), np.zeros(2, np.int64)
    for row in rows.mapInArrow(_document_counts, "texts binary, counts binary").toLocalIterator():
        counts += np.frombuffer(row.counts, np.int32).reshape(2, -1)
        texts += np.frombuffer(row.texts, np.int64)
    if not texts.all():
        rate = (texts[1] + 0.5) / (texts.sum() + 1)
        return ToxicityModel(np.zeros(0, np.int64), np.array([np.log(rate / (1 - rate))]))

    evidence = _evidence(counts, texts)
    features = np.argsort(-evidence, kind="stable")[:FEATURES]
    features = np.sort(features[evidence[features] >= LEAST_EVIDENCE])
    smoothed = counts[:, features] + 1.0
    ratios = np.log(smoothed[1] / (texts[1] + 2)) - np.log(smoothed[0] / (texts[0] + 2))
    wanted = np.zeros(1 << HASH_BITS, bool)
    wanted[features] = True

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flags = np.zeros((batch.num_rows, len(features)), bool)
            for part in parts(batch.column("text")):
                owners, hashes = wanted_ngrams(batch.column("text")[part.start:part.stop], wanted)
                flags[owners + part.start, np.searchsorted(features, hashes)] = True
            yield pa.record_batch({"label": batch.column("label"), "flags": pa.array(
                [np.packbits(f).tobytes() for f in flags], pa.binary())})

    labels, flags = [], []
    for row in rows.mapInArrow(present, "label int, flags binary").toLocalIterator():
        labels.append(row.label)
        flags.append(np.unpackbits(np.frombuffer(row.flags, np.uint8), count=len(features)))
    inputs = np.array(flags, np.uint8).reshape(-1, len(features))
    weights = fit_logistic(inputs, np.array(labels), PENALTY, ratios)
    return ToxicityModel(features, np.append(weights[:-1] * ratios, weights[-1]))


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str = "toxic",
                   size: int = TRAINING_TEXTS) -> DataFrame:
    """``text`` and the label of a bounded sample of the labelled documents.

    The sample is taken from the labels, which bounds what the join broadcasts.
    Null ids match nothing; an id labelled more than once takes its highest label.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label_col).isNotNull())
    picked = bounded_sample(known, size, "doc_id").groupBy("doc_id").agg(F.max(label_col).alias("label"))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select(
        "text", F.col("label").alias(label_col))
