"""Language of whole texts by a small convolutional network over bytes.

A text is cut into fixed-length windows of lower-cased bytes.  Filters of
several widths slide over each window, the strongest response of each filter is
kept, and a softmax layer turns these into language probabilities.  A text's
prediction is the mean log probability over all its windows, weighted by their
lengths.  Training and prediction are plain matrix products in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtick.llm.words import parts, text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
TEXTS_PER_LANGUAGE = 1000
WINDOWS_PER_TEXT = 4
STEPS = 700
BATCH = 64
UNKNOWN = "und"


def byte_windows(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of all texts, zero-padded; the text and the length of each."""
    raw, offsets = text_bytes(column)
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    owners = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts)
    begins = offsets[:-1][owners] + number * WINDOW
    lengths = np.minimum(offsets[1:][owners] - begins, WINDOW)
    padded = np.concatenate([np.where((raw >= 65) & (raw <= 90), raw + np.uint8(32), raw),
                             np.zeros(WINDOW, np.uint8)])
    windows = padded[begins[:, None] + np.arange(WINDOW)]
    windows[np.arange(WINDOW) >= lengths[:, None]] = 0
    return windows, owners, lengths


class ByteNetwork:
    """Embedding, filters and softmax layer; filters of all widths share one matrix."""

    def __init__(self, classes: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: rng.normal(size=shape).astype(np.float32)
        reach = np.repeat(WIDTHS, FILTERS)
        self.open = np.repeat(np.arange(max(WIDTHS)), EMBEDDING)[:, None] < reach
        self.layers = [normal(256, EMBEDDING), normal(len(self.open), len(reach)) * self.open / 4,
                       np.zeros(len(reach), np.float32), normal(len(reach), classes) / 8, np.zeros(classes, np.float32)]

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Patches, each filter's strongest place, and its response there."""
        embedding, filters, bias = self.layers[:3]
        values = embedding[windows]
        places = WINDOW - max(WIDTHS) + 1
        patches = np.concatenate([values[:, k:k + places] for k in range(max(WIDTHS))], axis=2)
        responses = (patches.reshape(-1, patches.shape[2]) @ filters).reshape(len(windows), places, -1)
        return patches, responses, np.maximum(responses.max(axis=1) + bias, 0)

    def log_chances(self, windows: np.ndarray) -> np.ndarray:
        logits = self.pooled(windows)[2] @ self.layers[3] + self.layers[4]
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        _, filters, _, output, shift = self.layers
        patches, responses, active = self.pooled(windows)
        logits = active @ output + shift
        chances = np.exp(logits - logits.max(axis=1, keepdims=True))
        chances /= chances.sum(axis=1, keepdims=True)
        chances[np.arange(len(labels)), labels] -= 1
        chances /= len(labels)
        back = (chances @ output.T) * (active > 0)
        best = responses.argmax(axis=1)
        chosen = patches[np.arange(len(labels))[:, None], best]
        to_patches = back[:, :, None] * filters.T
        to_bytes = np.zeros_like(self.layers[0])
        used = windows[np.arange(len(labels))[:, None, None], best[:, :, None] + np.arange(max(WIDTHS))]
        np.add.at(to_bytes, used.ravel(), to_patches.reshape(-1, EMBEDDING))
        return [to_bytes, np.einsum("nf,nfp->pf", back, chosen) * self.open, back.sum(axis=0),
                active.T @ chances, chances.sum(axis=0)]

    def train(self, windows: np.ndarray, labels: np.ndarray, seed: int = 8) -> None:
        """Adam over random batches, the same in every run."""
        rng, rate = np.random.default_rng(seed), 0.01
        mean, spread = [np.zeros_like(x) for x in self.layers], [np.zeros_like(x) for x in self.layers]
        for step in range(1, STEPS + 1):
            picked = rng.integers(len(windows), size=BATCH)
            pace = rate * min(1.0, 2 * (1 - step / (STEPS + 1)))
            for k, gradient in enumerate(self.gradients(windows[picked], labels[picked])):
                mean[k] += 0.1 * (gradient - mean[k])
                spread[k] += 0.01 * (gradient ** 2 - spread[k])
                scaled = mean[k] / (1 - 0.9 ** step) / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-8)
                self.layers[k] -= (pace * scaled).astype(np.float32)


class LanguageModel:
    """Predicts languages of texts; build it with ``train_language_model``."""

    def __init__(self, languages: list[str], network: ByteNetwork):
        self.languages, self.network = languages, network

    def predict(self, text: Column) -> Column:
        """A struct of ``lang`` and ``score`` (0 to 1); ``und`` and 0 if the text is
        null, has no letter, or nothing was learned."""
        languages, network = self.languages, self.network

        @F.arrow_udf("struct<lang: string, score: double>")
        def predict(column: pa.Array) -> pa.Array:
            best, scores = [], []
            for part in parts(column, 1 << 20):
                windows, owners, lengths = byte_windows(column[part.start:part.stop])
                sums = np.zeros((part.stop - part.start, len(languages)))
                for low in range(0, len(windows), BATCH):
                    rows = slice(low, low + BATCH)
                    np.add.at(sums, owners[rows], network.log_chances(windows[rows]) * lengths[rows, None])
                sums /= np.maximum(np.bincount(owners, lengths, len(sums)), 1)[:, None]
                chances = np.exp(sums - sums.max(axis=1, keepdims=True))
                best += [languages[k] for k in chances.argmax(axis=1)]
                scores += list(1 / chances.sum(axis=1))
            return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(scores, pa.float64())],
                                              ["lang", "score"])

        unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
        if not languages:
            return unknown
        return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(unknown)


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit on at most about ``TEXTS_PER_LANGUAGE`` texts of each language, and
    ``WINDOWS_PER_TEXT`` evenly spread windows of each; rows with a null text or
    language, or without a letter, are left out."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = rows.groupBy("lang").count()
    picked = F.pmod(F.xxhash64("text"), "count") < TEXTS_PER_LANGUAGE
    sample = rows.join(F.broadcast(counts), "lang").where(picked).select("text", "lang")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch.column("text")):
                windows, owners, _ = byte_windows(batch.column("text")[part.start:part.stop])
                first = np.searchsorted(owners, np.arange(part.stop - part.start + 1))
                kept = np.unique(np.concatenate([
                    np.linspace(a, b - 1, WINDOWS_PER_TEXT).astype(int) for a, b in zip(first[:-1], first[1:])]))
                yield pa.record_batch({
                    "lang": batch.column("lang").take(pa.array(owners[kept] + part.start)),
                    "window": pa.array([w.tobytes() for w in windows[kept]], pa.binary())})

    found = sample.mapInArrow(cut, "lang string, window binary").toPandas().sort_values(["lang", "window"])
    languages = sorted(found["lang"].unique())
    network = ByteNetwork(len(languages))
    if len(languages) > 1:
        windows = np.array([np.frombuffer(w, np.uint8) for w in found["window"]])
        network.train(windows, np.searchsorted(languages, found["lang"]))
    return LanguageModel(languages, network)
