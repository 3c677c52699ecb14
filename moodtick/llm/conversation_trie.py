"""The prefix trie of a corpus of conversations.

Conversations that start with the same turns share the nodes of those turns, so
the trie shows how much text a prefix cache or a packed training set would save.

Turns become 16-byte digests and a conversation the path of its digests.  Equal
paths are counted first.  Sorted paths are cut into range shards; each shard
numbers its turns in a dictionary and inserts its paths, medians first, into a
ternary search tree.  A node whose conversations all lie in one shard is finished
there.  Only the nodes on a shard's first and last path can reach into another
shard: these two paths carry what is known of them into the next, far smaller
round, until one shard is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtick.session import freeze

DIGEST_BYTES = 16
SHARD_PATHS = 10_000
ID_BLOCK_BITS = 12

PART = "struct<n:bigint,low:bigint,children:bigint,leaves:bigint,saved:bigint,ends:string>"
PATHS = f"path binary, sizes array<bigint>, parts array<{PART}>"
NODES = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
         "n_leaves bigint, saved_tokens bigint, ends_sha256 string, key binary, parent_key binary")
FOLDED = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()),
    ("ends_sha256", pa.string()), ("key", pa.binary()), ("parent_key", pa.binary()),
    ("path", pa.binary()), ("sizes", pa.list_(pa.int64())),
    ("parts", pa.list_(pa.struct([("n", pa.int64()), ("low", pa.int64()), ("children", pa.int64()),
                                  ("leaves", pa.int64()), ("saved", pa.int64()), ("ends", pa.string())])))])
COUNTED = pa.schema([FOLDED.field(name) for name in ("path", "sizes", "parts")])
NOBODY = hashlib.sha256(b"").hexdigest()


def encoded_turns(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` in order: 16-byte digest and text bytes.

    Turns are ordered by ``turn``, null first, then by role and digest.  Null roles and
    texts count as empty.  Rows without a ``conv_id`` belong to no conversation and
    are left out.  Repeated rows are separate turns.  Other columns are ignored.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    spelled = F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)
    turn = F.struct("turn", role.alias("role"), F.unhex(F.md5(spelled.cast("binary"))).alias("digest"),
                    F.octet_length(text).cast("long").alias("size"))
    return (conversations.where(F.col("conv_id").isNotNull())
            .groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"], t["size"])).alias("turns")))


def _counted_paths(sequences: DataFrame) -> DataFrame:
    """Each distinct path with its number of conversations, smallest id and id digest.

    SHA-256 reads all ids of a path in order, so one task has to see them.  They
    reach it as short joined blocks that it reads one after another.
    """
    digests = F.transform("turns", lambda t: F.hex(t["digest"]))
    blocks = (sequences
              .select(F.unhex(F.array_join(digests, "")).alias("path"),
                      F.transform("turns", lambda t: t["size"]).alias("sizes"), "conv_id")
              .groupBy("path", F.shiftright("conv_id", ID_BLOCK_BITS).alias("block"))
              .agg(F.first("sizes").alias("sizes"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("low"),
                   F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if current is None or row["path"] != current["path"]:
                    if current is not None:
                        done.append(current)
                    current = row | {"sha": hashlib.sha256(row["ids"].encode())}
                else:
                    current["sha"].update(b"," + row["ids"].encode())
                    current["n"] += row["n"]
            yield _path_rows(done)
            done = []
        yield _path_rows([current] if current else [])

    return blocks.repartition("path").sortWithinPartitions("path", "block").mapInArrow(joined, PATHS)


def _path_rows(paths: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [{"path": p["path"], "sizes": p["sizes"],
          "parts": [{"n": p["n"], "low": p["low"], "children": 0, "leaves": 0, "saved": 0,
                     "ends": p["sha"].hexdigest()}]} for p in paths], COUNTED)


def _medians_first(count: int) -> Iterator[int]:
    """All positions of a sorted list, each range's median before its halves."""
    ranges = [(0, count)]
    for low, high in ranges:
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


class _TernaryTree:
    """A ternary search tree of turn numbers; node 0 is the root without a turn.

    Nodes stand in lists in order of insertion, every parent before its children.
    """

    def __init__(self):
        self.turn, self.digest, self.depth, self.parent, self.size = [-1], [b""], [0], [-1], [0]
        self.lower, self.equal, self.higher = [0], [0], [0]
        self.parts = [self.empty()]

    @staticmethod
    def empty() -> dict:
        return {"n": 0, "low": None, "children": 0, "leaves": 0, "saved": 0, "ends": None}

    def _child(self, parent: int, turn: int) -> int:
        """The parent's child for a turn, made where it is missing."""
        links, at = self.equal, parent
        while links[at]:
            at = links[at]
            if turn == self.turn[at]:
                return at
            links = self.lower if turn < self.turn[at] else self.higher
        links[at] = node = len(self.turn)
        for values, value in ((self.turn, turn), (self.depth, self.depth[parent] + 1), (self.parent, parent),
                              (self.size, 0), (self.digest, b""), (self.lower, 0), (self.equal, 0),
                              (self.higher, 0), (self.parts, self.empty())):
            values.append(value)
        return node

    def insert(self, turns: list[int], digests: list[bytes], sizes: list[int], parts: list[dict]) -> list[int]:
        """The nodes of a path from the root on; ``parts`` belong to its last nodes."""
        nodes = [0]
        for turn, digest, size in zip(turns, digests, sizes):
            node = self._child(nodes[-1], turn)
            if not self.digest[node]:
                self.digest[node] = hashlib.md5(self.digest[nodes[-1]] + digest).digest()
                self.size[node] = size
            nodes.append(node)
        for node, part in zip(nodes[len(nodes) - len(parts):], parts):
            self.add(node, part)
        return nodes

    def add(self, node: int, part: dict) -> None:
        own = self.parts[node]
        for name in ("n", "children", "leaves", "saved"):
            own[name] += part[name]
        own["low"] = min((x for x in (own["low"], part["low"]) if x is not None), default=None)
        own["ends"] = own["ends"] or part["ends"]


def _fold_shard(paths: list[dict], first_round: bool, last_round: bool) -> list[dict]:
    """The finished nodes of a shard of sorted paths, and its first and last path
    with what is known of the nodes on them."""
    if not paths:
        return []
    split = [[p["path"][i:i + DIGEST_BYTES] for i in range(0, len(p["path"]), DIGEST_BYTES)] for p in paths]
    numbers = {digest: i for i, digest in enumerate(sorted({d for digests in split for d in digests}))}
    tree, open_paths = _TernaryTree(), {}
    for i in _medians_first(len(paths)):
        nodes = tree.insert([numbers[d] for d in split[i]], split[i], paths[i]["sizes"], paths[i]["parts"])
        if i in (0, len(paths) - 1) and not last_round:
            open_paths[i] = nodes
    unfinished = {node for nodes in open_paths.values() for node in nodes}
    for node in range(len(tree.turn) - 1, -1, -1):
        if node not in unfinished:
            part = tree.parts[node]
            part["leaves"] += not part["children"]
            part["saved"] += (part["n"] - 1) * tree.size[node]
            if node:
                tree.add(tree.parent[node], part | {"children": 1, "ends": None})
    rows = []
    for node, part in enumerate(tree.parts):
        if node not in unfinished:
            parent = tree.parent[node]
            rows.append({
                "conv_id": part["low"], "depth": tree.depth[node],
                "parent_conv_id": tree.parts[parent]["low"] if node and parent not in unfinished else None,
                "n_convs": part["n"], "n_children": part["children"], "n_leaves": part["leaves"],
                "saved_tokens": part["saved"], "ends_sha256": part["ends"] or NOBODY,
                "key": None if first_round else tree.digest[node],
                "parent_key": tree.digest[parent] if parent in unfinished else None})
    told = set()
    for i, nodes in sorted(open_paths.items()):
        rows.append({"path": paths[i]["path"], "sizes": paths[i]["sizes"],
                     "parts": [tree.parts[node] for node in nodes if node not in told]})
        told.update(nodes)
    return rows


def _fold(first_round: bool, last_round: bool):
    """Every Arrow batch of sorted paths is a shard; the last round has only one."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = (batch.to_pylist() for batch in batches)
        if last_round:
            shards = [[path for shard in shards for path in shard]]
        for shard in shards:
            yield pa.RecordBatch.from_pylist(_fold_shard(shard, first_round, last_round), FOLDED)

    return fold


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """The nodes of the prefix trie of ``sequences``, as :func:`encoded_turns` gives them.

    A node stands for a distinct sequence of first turns; its members are the
    conversations that start with it, those without turns at the root.  Columns:
    ``conv_id``, the smallest member, which with ``depth`` names the node;
    ``parent_conv_id``, null at the root; ``n_convs`` members; ``n_children``;
    ``n_leaves``, childless nodes in its subtree, itself included; ``saved_tokens``,
    the text bytes that its subtree stores once instead of once per member; and
    ``ends_sha256`` over the ascending ids of the members that end here.

    Ids must be unique whole numbers; empty input has no nodes.  A conversation's
    turn digests have to fit into a task.
    """
    level, rounds, first = freeze(_counted_paths(sequences), "conversation-paths"), [], True
    while True:
        count = level.count()
        last = count <= SHARD_PATHS
        # Several shards to a partition, so that every round leaves far fewer paths.
        dealt = level.coalesce(1) if last else level.repartitionByRange(count // (4 * SHARD_PATHS) + 1, "path")
        ordered = dealt.sortWithinPartitions("path")
        folded = freeze(ordered.mapInArrow(_fold(first, last), f"{NODES}, {PATHS}"), "conversation-trie")
        rounds.append(folded.where("path IS NULL"))
        if last:
            break
        level, first = folded.where("path IS NOT NULL").select("path", "sizes", "parts"), False
    nodes = rounds[0]
    for more in rounds[1:]:
        nodes = nodes.unionByName(more)
    columns = nodes.columns[:8]
    parents = nodes.where("key IS NOT NULL").select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    waiting = nodes.where("parent_key IS NOT NULL").join(parents, "parent_key")
    return (nodes.where("parent_key IS NULL").select(*columns)
            .unionByName(waiting.withColumn("parent_conv_id", F.col("above")).select(*columns)))
