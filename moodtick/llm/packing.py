"""Pack tokenised documents into fixed-length training sequences.

Every document is cut into full windows and one remainder.  Combinations of one
to three remainder lengths that fill a window exactly are enumerated, and
non-negative least squares finds how often to use each so that together they
match the histogram of lengths.  Counts are rounded down, and what is left is
packed greedily, longest first.  The plan has a few thousand rows whatever the
input; documents find their places by their rank within their length.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtick.llm.words import parts
from moodtick.session import freeze

WINDOW = 1024
END_ID = 0
RANKED_ROWS = 100_000
ITERATIONS = 400
# Short endings, words, numbers and signs with a space before them, and white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def load_tokenizer(definition: str) -> tiktoken.Encoding:
    """A byte-level BPE of the tokenizers library, run by tiktoken.

    Both give the same ids, the latter several times faster.  The split rule is that
    of the ``ByteLevel`` pre-tokenizer, and token numbers follow the order of merges.
    """
    parts = json.loads(definition)
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in parts["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in parts["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_encoder(definition: str) -> Callable[[str], list[int]]:
    """Encodes texts of any kind; those that tiktoken can't split go to the tokenizers library."""
    fast, sure = load_tokenizer(definition), tokenizers.Tokenizer.from_str(definition)

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:  # white space by the million overflows its matcher
            return sure.encode(text, add_special_tokens=False).ids

    return encode


def _pieces(docs: DataFrame, tokenizer_file: str, window: int) -> DataFrame:
    """Full windows and remainders of every document, with their checksums."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_encoder(definition)
        for batch in batches:
            for part in parts(batch.column("text")):
                rows = []
                for row in range(part.start, part.stop):
                    text = batch.column("text")[row].as_py() or ""
                    ids = np.array([*encode(text), END_ID], "<u4")
                    rows += [(row, low, min(window, len(ids) - low), zlib.crc32(ids[low:low + window]), len(ids))
                             for low in range(0, len(ids), window)]
                row, *numbers = np.array(rows, np.int64).T
                yield pa.record_batch([batch.column("doc").take(pa.array(row)), *map(pa.array, numbers)],
                                      ["doc", "start", "length", "ids_crc32", "doc_tokens"])

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(cut, f"doc {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def filling_combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """All combinations of up to three of the lengths that fill the window; 0 pads."""
    known = np.zeros(window + 1, bool)
    known[lengths] = True
    known[0] = True
    a, b = np.meshgrid(np.flatnonzero(known), np.flatnonzero(known), indexing="ij")
    c = window - a - b
    fits = (a <= b) & (b <= c)
    fits[fits] = known[c[fits]]
    return np.stack([a[fits], b[fits], c[fits]], axis=1)


def repeat_counts(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative least squares by accelerated projected gradients."""
    solution = ahead = np.zeros(len(combinations))
    size = len(histogram)
    uses = np.bincount(combinations.ravel(), minlength=size).astype(float)
    uses[0] = 0
    pace = 1 / np.maximum(uses[combinations].sum(axis=1), 1)
    weight = 1.0
    for _ in range(ITERATIONS):
        made = np.bincount(combinations.ravel(), np.repeat(ahead, 3), size)
        error = made - histogram
        error[0] = 0
        following = np.maximum(ahead - pace * error[combinations].sum(axis=1), 0)
        faster = (1 + np.sqrt(1 + 4 * weight ** 2)) / 2
        ahead = following + (weight - 1) / faster * (following - solution)
        solution, weight = following, faster
    return solution


def plan_sequences(histogram: np.ndarray) -> list[tuple[list[int], int]]:
    """Length combinations and how many sequences use each; every piece is used once."""
    window = len(histogram) - 1
    left, plan = histogram.copy(), []

    def use(lengths: list[int], most: float) -> None:
        kinds, times = np.unique(lengths, return_counts=True)
        count = int(min(most, (left[kinds] // times).min()))
        if count:
            left[kinds] -= count * times
            plan.append((lengths, count))

    combinations = filling_combinations(np.flatnonzero(histogram), window)
    wanted = repeat_counts(combinations, histogram)
    for k in np.argsort(-wanted, kind="stable"):
        if wanted[k] >= 0.5:
            use([int(x) for x in combinations[k] if x], round(wanted[k]))
    while left.any():
        room, lengths, rest = window, [], left.copy()
        while len(fitting := np.flatnonzero(rest[:room + 1])):
            lengths.append(int(fitting[-1]))
            rest[lengths[-1]] -= 1
            room -= lengths[-1]
        use(lengths, np.inf)
    return plan


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id",
                   text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    A document is its token ids and one closing id 0; null texts are empty.  No
    sequence holds more than ``window`` ids.  Returns ``id_col``, ``start`` (ids
    of the document before the piece), ``length``, ``ids_crc32`` (of the piece's
    ids as little-endian 32-bit numbers), ``doc_tokens`` (with the closing id),
    ``sequence_id`` and ``offset`` (place in the sequence, without gaps).  Other
    columns are ignored; repeated rows are packed as often as they occur.

    ``tokenizer_file`` is a file of the tokenizers library, read on the driver;
    the default is ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    pieces = freeze(_pieces(docs, tokenizer_file, window), "pieces")

    histogram = np.zeros(window + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        histogram[row.length] = row["count"]
    used, sequences, slots = np.zeros(window + 1, np.int64), 0, {int(n): [] for n in np.flatnonzero(histogram)}
    for lengths, count in plan_sequences(histogram):
        offset = 0
        for length in lengths:
            slots[length].append((int(used[length]), sequences, offset))
            used[length] += count
            offset += length
        sequences += count
    places = docs.sparkSession.createDataFrame(
        [(n, int(histogram[n]) // RANKED_ROWS + 1, own) for n, own in slots.items()],
        "length long, groups long, slots array<struct<rank: long, sequence: long, offset: long>>")

    # Ranks are counted in groups, so that one very common length is no single task.
    grouped = pieces.join(F.broadcast(places), "length").withColumn(
        "group", F.pmod(F.xxhash64("doc", "start", "ids_crc32"), "groups"))
    sizes = grouped.groupBy("length", "group").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "group", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    order = Window.partitionBy("length", "group").orderBy("doc", "start", "ids_crc32")
    ranked = grouped.withColumn("rank", F.row_number().over(order) - 1).join(sizes, ["length", "group"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("before"))
    slot = F.element_at(F.filter("slots", lambda s: s["rank"] <= F.col("rank")), -1)
    return ranked.withColumn("slot", slot).select(
        F.col("doc").alias(id_col), "start", "length", "ids_crc32", "doc_tokens",
        (F.col("slot.sequence") + F.col("rank") - F.col("slot.rank")).alias("sequence_id"),
        F.col("slot.offset").alias("offset"))
