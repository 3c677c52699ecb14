"""Word shingle sets of whole texts, as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from moodtick.llm.words import hash_words, window_hashes

SHINGLE_WORDS = 5


def shingle_sets(column: pa.Array | pa.ChunkedArray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, ascending, and where each text's begin.

    A shingle is ``width`` consecutive words with A-Z folded to a-z.  A text with
    fewer words has one shingle, all of its words; a text without words has none.
    """
    words = hash_words(column, lower=True)
    short = np.flatnonzero((words.counts > 0) & (words.counts < width))
    hashes = window_hashes(words.hashes, width)
    for i in short:
        own = words.hashes[words.first[i]:words.first[i + 1]]
        hashes[words.first[i]] = window_hashes(own, len(own))[0]
    sizes = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    keep = words.places() < np.repeat(sizes, words.counts)
    hashes, owners = hashes[keep], words.owners()[keep]
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    hashes, owners = hashes[fresh], owners[fresh]
    return hashes, np.searchsorted(owners, np.arange(len(words.first)))


def minhash(hashes: np.ndarray, first: np.ndarray, count: int, seed: int = 1) -> np.ndarray:
    """Signatures of ``count`` minima per set, one row per set; sets may not be empty.

    Each minimum is taken over the products with one random odd number, which
    permutes the 64-bit values.
    """
    factors = np.random.default_rng(seed).integers(1 << 63, size=count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    product = np.empty_like(hashes)
    signatures = np.empty((len(first) - 1, count), np.uint64)
    for k, factor in enumerate(factors):
        np.multiply(hashes, factor, out=product)
        signatures[:, k] = np.minimum.reduceat(product, first[:-1])
    return signatures
