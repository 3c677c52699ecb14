"""Find documents whose word 5-grams overlap, and the groups they form.

MinHash banding: every distinct set of shingles gets rows of minima.  Two sets
meet if a whole row is equal.  The length of a row is fixed beforehand: the
longest at which a pair at the similarity threshold meets in some row with the
target probability.  All sets that meet are then compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtick.llm.components import connected_components
from moodtick.llm.shingles import minhash, shingle_sets
from moodtick.llm.words import mix, parts
from moodtick.session import freeze

TRIES = 20
DEPTH = 8
BLOCK_SETS = 1024
BLOCK_SHINGLES = 1 << 20
MATRIX_CELLS = 1 << 22


def prefix_length(threshold: float, recall: float, tries: int = TRIES, depth: int = DEPTH) -> int:
    """The longest prefix at which a pair at the threshold still meets in one of
    the tries with probability ``recall``."""
    length = depth
    while length > 1 and 1 - (1 - threshold ** length) ** tries < recall:
        length -= 1
    return length


def _set_ids(hashes: np.ndarray, first: np.ndarray) -> list[int]:
    return [int.from_bytes(hashlib.blake2b(hashes[a:b].tobytes(), digest_size=8).digest(), "little", signed=True)
            for a, b in zip(first[:-1], first[1:])]


def _sketches(docs: DataFrame, length: int) -> DataFrame:
    """Per row: its id, the key of its text, the id and size of its shingle set,
    and one node key per trie.  Texts without words have null sketches."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b[p.start:p.stop] for b in batches for p in parts(b.column("text"))):
            hashes, first = shingle_sets(batch.column("text"))
            sizes = np.diff(first)
            filled = np.flatnonzero(sizes > 0)
            nodes = [None] * len(sizes)
            ids = [None] * len(sizes)
            if len(filled):
                starts = np.append(first[:-1][filled], first[-1])
                minima = minhash(hashes, starts, TRIES * length).reshape(len(filled), TRIES, length)
                keys = np.tile(np.arange(TRIES, dtype=np.uint64), (len(filled), 1))
                for k in range(length):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + minima[:, :, k])
                for i, own, key in zip(filled, _set_ids(hashes, starts), keys.view(np.int64)):
                    ids[i], nodes[i] = own, key
            yield pa.record_batch({
                "doc": batch.column("doc"), "text_key": batch.column("text_key"),
                "set_id": pa.array(ids, pa.int64()), "size": pa.array(sizes, pa.int64()),
                "nodes": pa.array(nodes, pa.list_(pa.int64())),
            })

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(sketch, f"doc {kind}, text_key long, set_id long, size long, nodes array<bigint>")


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (b[p.start:p.stop] for b in batches for p in parts(b.column("text"))):
        hashes, first = shingle_sets(batch.column("text"))
        yield pa.record_batch({
            "set_id": batch.column("set_id"),
            "shingles": pa.array([hashes[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary()),
        })


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common shingles of every two sets."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    places = np.cumsum(shared) - 1
    keep = shared[column]
    owners, column = owners[keep], places[column[keep]]
    order = np.argsort(column, kind="stable")
    owners, column = owners[order], column[order]
    found = np.zeros((len(sets), len(sets)), np.float32)
    width = max(1, MATRIX_CELLS // len(sets))
    for low in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [low, low + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owners[a:b], column[a:b] - low] = 1
        found += part @ part.T
    return found


def _compare(threshold: float):
    """Links inside one node: each member's number of linked documents that it
    meets in no earlier trie, and the smallest member that links connect it to."""

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("set_id").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        copies = table.column("copies").to_numpy()
        nodes = np.array(table.column("nodes").to_pylist())
        block = table.column("block").to_numpy()
        sizes = np.array([len(s) for s in sets], np.float32)
        overlap = _overlaps(sets)
        linked = overlap >= np.float32(threshold) * (sizes[:, None] + sizes - overlap) - 1e-3
        np.fill_diagonal(linked, False)
        if table.column("left")[0].as_py() != table.column("right")[0].as_py():
            linked &= block[:, None] != block
        for trie in range(table.column("trie")[0].as_py()):
            linked &= nodes[:, trie, None] != nodes[:, trie]
        root = np.arange(len(ids))
        order = np.argsort(ids)
        for i in order:
            if root[i] == i:
                reached, edge = {i}, [i]
                while edge:
                    more = np.flatnonzero(linked[edge].any(axis=0))
                    edge = [j for j in more if j not in reached]
                    reached.update(edge)
                root[list(reached)] = i
        return pa.table({"set_id": ids, "root": ids[root], "links": (linked @ copies).astype(np.int64)})

    return compare


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Each document with its group and its number of similar documents.

    Two documents are similar if the Jaccard similarity of their sets of five
    consecutive words (A-Z folded to a-z) is at least ``threshold``.  A pair at
    the threshold is found with probability ``recall``, a closer pair almost
    surely; no pair below it is ever reported.

    Returns ``id_col``, ``class_id`` (the smallest id among the documents that
    chains of links connect) and ``n_links`` (other documents similar to this
    one, copies included), one row per input row; other columns are ignored.
    Null and empty texts have no links, and a class of their own.  Equal rows
    are copies of each other.  A group of null ids only has a null class.

    Documents with equal sets are compared once.  A node with many sets is
    compared block by block in separate tasks.  Sets are known by 64-bit digests.
    """
    length = prefix_length(threshold, recall)
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"),
                       F.xxhash64(text_col).alias("text_key"))
    sketches = freeze(_sketches(docs, length), "sketches")
    sets = sketches.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc").alias("doc"), F.count("*").alias("copies"), F.first("size").alias("size"),
        F.first("text_key").alias("text_key"), F.first("nodes").alias("nodes"))
    members = sets.select("set_id", "size", F.posexplode("nodes").alias("trie", "node"))
    nodes = (members.groupBy("node", "trie")
             .agg(F.count("*").alias("members"), F.sum("size").alias("shingles"),
                  F.bit_xor(F.xxhash64("set_id")).alias("who"))
             .where("members > 1"))
    # The same sets often meet in several tries: the first of those is enough.
    nodes = nodes.groupBy("who", "members", "shingles").agg(F.min_by(F.struct("node", "trie"), "trie").alias("n"))
    blocks = F.greatest(F.ceil(F.col("members") / BLOCK_SETS), F.ceil(F.col("shingles") / BLOCK_SHINGLES))
    nodes = nodes.select("n.*", F.least(blocks, "members").cast("int").alias("blocks"))
    meeting = freeze(members.drop("size").join(nodes, ["node", "trie"]), "meeting")

    wanted = meeting.select("set_id").distinct().join(sets.select("set_id", "text_key", "copies", "nodes"), "set_id")
    texts = docs.where("text is not null").groupBy("text_key").agg(F.first("text").alias("text"))
    shingles = texts.join(wanted.select("text_key", "set_id"), "text_key").select("set_id", "text").mapInArrow(
        _shingles, "set_id long, shingles binary")
    described = wanted.drop("text_key").join(shingles, "set_id")

    own = F.pmod(F.xxhash64("set_id"), "blocks").cast("int")
    spread = meeting.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    spread = spread.withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")})
    links = freeze(
        spread.join(described, "set_id").groupBy("node", "left", "right")
        .applyInArrow(_compare(threshold), "set_id long, root long, links long"), "links")

    roots = connected_components(links.select("set_id", "root"))
    degrees = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    labelled = (sets.select("set_id", "doc", "copies")
                .join(degrees, "set_id", "left")
                .join(roots.select(F.col("u").alias("set_id"), F.col("v").alias("root")), "set_id", "left")
                .withColumn("root", F.coalesce("root", "set_id")))
    classes = labelled.groupBy("root").agg(F.min("doc").alias("class_id"))
    labelled = labelled.join(classes, "root").select(
        "set_id", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return sketches.select("doc", "set_id").join(labelled, "set_id", "left").select(
        F.col("doc").alias(id_col),
        F.when(F.col("set_id").isNull(), F.col("doc")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
