"""The prefix trie against a dictionary of all prefixes."""

from __future__ import annotations

import hashlib
import random

from moodtick.llm import conversation_trie
from moodtick.llm.conversation_trie import encoded_turns, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, path string"


def brute_force(rows):
    talks = {}
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {conv: tuple(t[2:] for t in sorted(turns)) for conv, turns in talks.items()}
    members = {}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    found = []
    for prefix, ids in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(ids) if talks[c] == prefix)
        found.append((min(ids), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(ids),
                      len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def trie(frame, rows):
    found = prefix_trie(encoded_turns(frame(rows, SCHEMA)))
    return sorted((tuple(r) for r in found.collect()), key=str)


def talks(count):
    # Made-up chat turns.
    rng = random.Random(count)
    rows = []
    for conv in range(count):
        for turn in range(rng.randrange(1, 7)):
            rows.append((conv * 1000, turn, rng.choice(["user", "bot"]), rng.choice(["", "hé", "yes"]), "x"))
    return rows


def test_matches_brute_force_with_odd_rows(frame):
    rows = talks(60) + [(None, 1, "user", "lost", None), (1, None, None, None, None), (1, 0, "user", "hé", None),
                        (2, 0, "user", "hé", None), (2, 0, "user", "hé", None), (3, 0, "use", "rhé" * 900, None)]
    assert trie(frame, rows) == brute_force(rows)


def test_many_small_shards_are_merged(frame, spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "SHARD_PATHS", 9)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = talks(150)
        assert trie(frame, rows) == brute_force(rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_conversations_without_turns_end_at_the_root(frame):
    empty = frame([(7, []), (5, [])], "conv_id long, turns array<struct<digest:binary,size:bigint>>")
    ends = hashlib.sha256(b"5,7").hexdigest()
    assert [tuple(r) for r in prefix_trie(empty).collect()] == [(5, 0, None, 2, 0, 1, 0, ends)]


def test_empty_table(frame):
    assert trie(frame, []) == []
