"""Class-based n-gram language model: scores texts by word classes and their order.

Words are grouped by exchange clustering: each moves to the class in which the
corpus becomes likeliest.  The most frequent words settle first, among themselves.
Then all words with enough occurrences join, and go on moving in sweeps over the
whole corpus; the rarest words share one class.  A word's probability is that of its
class after the class before it, times that of the word within its class.

Word counts follow the corpus, so they stay distributed: chunks of text send their
distinct words to buckets and get the corpus counts and classes of just those words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtick.llm import chunks
from moodtick.llm.words import Words, hash_words
from moodtick.session import freeze

FREQUENT_WORDS = 400
CLASSES = 32
LEAST_COUNT = 5
SWEEPS = 20
PRIOR = 5.0

# Sweeps over all words end after so many, or when a smaller share of the words moves.
CORPUS_SWEEPS = 8
SETTLED = 0.01

# Classes after the learned ones: words seen too rarely for a class, and text ends.
RARE, END = CLASSES, CLASSES + 1
ALL_CLASSES = CLASSES + 2
GAIN_ROWS = 1 << 16


def _f(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1e-12))


def exchange_clusters(pairs: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """Classes of the first words of a table of neighbour counts.

    The last two rows and columns of ``pairs`` are all other words and text ends,
    which keep a class each.  Words start in turn, most frequent first, and move
    while the likelihood of the class sequence grows.
    """
    words = len(pairs) - 2
    own = np.append(np.arange(words) % classes, [classes, classes + 1])
    member = np.eye(classes + 2)[own]
    table = member.T @ pairs @ member
    for _ in range(SWEEPS):
        moved = 0
        for word in range(words):
            out, into, self_pairs = pairs[word] @ member, pairs[:, word] @ member, pairs[word, word]
            old = own[word]
            out[old] -= self_pairs
            into[old] -= self_pairs
            table[old] -= out
            table[:, old] -= into
            table[old, old] -= self_pairs
            rows, columns, middle = table[:classes], table[:, :classes].T, np.diag(table)[:classes]
            gain = (_f(rows + out) - _f(rows)).sum(axis=1) + (_f(columns + into) - _f(columns)).sum(axis=1)
            gain -= _f(middle + out[:classes]) + _f(middle + into[:classes]) - _f(middle)
            gain += _f(middle + out[:classes] + into[:classes] + self_pairs)
            for sums, more in ((table.sum(axis=1)[:classes], out.sum()), (table.sum(axis=0)[:classes], into.sum())):
                gain -= _f(sums + more + self_pairs) - _f(sums)
            new = int(gain.argmax())
            if gain[new] <= gain[old] + 1e-9:
                new = old
            table[new] += out
            table[:, new] += into
            table[new, new] += self_pairs
            member[word, old], member[word, new] = 0, 1
            own[word] = new
            moved += new != old
        if not moved:
            break
    return own[:words]


class _Chunk:
    """The words of a chunk, with what the buckets answered about them."""

    def __init__(self, table: pa.Table | pa.RecordBatch, buckets: int, answers: pa.Table | None = None):
        self.number = table.column("chunk")[0].as_py()
        self.words: Words = hash_words(table.column("text"), lower=True)
        self.train = np.array(table.column("train"), bool)
        self.distinct, self.word = np.unique(self.words.hashes, return_inverse=True)
        self.bounds = chunks.cut(chunks.bucket_of(self.distinct, buckets), buckets)
        self.counts, self.classes = np.zeros(len(self.distinct), np.int64), np.full(len(self.distinct), RARE)
        rows = answers.to_pylist() if answers else []
        for row in sorted(rows, key=lambda r: r["classes"] is not None):
            part = slice(self.bounds[row["bucket"]], self.bounds[row["bucket"] + 1])
            if row["classes"] is None:
                self.counts[part] = np.frombuffer(row["counts"], np.int64)
            else:
                common = np.flatnonzero(self.counts[part] >= LEAST_COUNT) + part.start
                self.classes[common] = np.frombuffer(row["classes"], np.uint8)

    def tokens(self) -> tuple[np.ndarray, np.ndarray]:
        """The text of every token, and its number among the distinct words; each
        text is followed by its end, numbered -1."""
        counts = self.words.counts + 1
        word = np.full(counts.sum(), -1)
        inside = np.ones(len(word), bool)
        inside[np.cumsum(counts) - 1] = False
        word[inside] = self.word
        return np.repeat(np.arange(len(counts)), counts), word

    def by_bucket(self, **columns: list) -> pa.Table:
        """A message to each bucket that owns some of the words."""
        filled = [b for b in range(len(self.bounds) - 1) if self.bounds[b] < self.bounds[b + 1]]
        return pa.table({"bucket": pa.array(filled, pa.int32()),
                         "chunk": pa.array([self.number] * len(filled), pa.int32()),
                         **{name: pa.array([make(slice(self.bounds[b], self.bounds[b + 1])).tobytes() for b in filled],
                                           pa.binary()) for name, make in columns.items()}})


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, counts, len(distinct)).astype(np.int64), place


def _count_answers(table: pa.Table) -> pa.Table:
    """Corpus counts for each chunk's words, and one row about the bucket's own words."""
    rows = table.to_pylist()
    keys = [np.frombuffer(r["keys"], np.uint64) for r in rows]
    counts = np.concatenate([np.frombuffer(r["counts"], np.int32) for r in rows])
    distinct, sums, place = _sum_by_key(np.concatenate(keys), counts)
    parts = np.split(sums[place], np.cumsum([len(k) for k in keys])[:-1])
    best = np.argsort(-sums, kind="stable")[:FREQUENT_WORDS]
    bucket = rows[0]["bucket"]
    return pa.table({
        "bucket": pa.array([bucket] * (len(rows) + 1), pa.int32()),
        "chunk": pa.array([r["chunk"] for r in rows] + [None], pa.int32()),
        "counts": pa.array([p.tobytes() for p in parts] + [None], pa.binary()),
        "total": pa.array([None] * len(rows) + [int(sums.sum())], pa.int64()),
        "seen": pa.array([None] * len(rows) + [int((sums > 0).sum())], pa.int64()),
        "rare": pa.array([None] * len(rows) + [int(sums[sums < LEAST_COUNT].sum())], pa.int64()),
        "rare_seen": pa.array([None] * len(rows) + [int(((sums > 0) & (sums < LEAST_COUNT)).sum())], pa.int64()),
        "best": pa.array([None] * len(rows) + [[{"word": int(w), "count": int(c)} for w, c in zip(
            distinct[best].view(np.int64), sums[best])]], pa.list_(pa.struct([("word", pa.int64()), ("count", pa.int64())]))),
    })


COUNT_ANSWER = ("bucket int, chunk int, counts binary, total long, seen long, rare long, rare_seen long, "
                "best array<struct<word: long, count: long>>")


def _pairs(labels: np.ndarray, kinds: int) -> pa.Table:
    """How often each label follows each other one; the last label ends every text."""
    before = np.roll(labels, 1)
    counts = np.bincount(before * kinds + labels, minlength=1)
    codes = np.flatnonzero(counts)
    return pa.table({"before": codes // kinds, "after": codes % kinds, "count": counts[codes]})


def _pair_table(pairs: DataFrame, kinds: int) -> np.ndarray:
    table = np.zeros((kinds, kinds))
    for row in freeze(pairs.groupBy("before", "after").agg(F.sum("count").alias("count")), "pairs").collect():
        table[row.before, row.after] = row["count"]
    return table


class _Coded:
    """The training texts of a chunk as numbers of its common words, and their classes.

    After the common words, one number stands for all others and one for text ends.
    """

    def __init__(self, table: pa.Table, buckets: int, answers: pa.Table | None, start: tuple[np.ndarray, np.ndarray]):
        row = table.select(["chunk", "keys", "codes"]).to_pylist()[0]
        self.number = row["chunk"]
        self.keys, self.codes = np.frombuffer(row["keys"], np.uint64), np.frombuffer(row["codes"], np.int32)
        self.bounds = chunks.cut(chunks.bucket_of(self.keys, buckets), buckets)
        self.classes = np.full(len(self.keys), RARE, np.uint8)
        if answers is None:
            first, classes = start
            known = chunks.among(self.keys, first)
            self.classes[known] = classes[np.searchsorted(first, self.keys[known])]
        else:
            for bucket, classes in zip(answers.column("bucket").to_pylist(), answers.column("classes").to_pylist()):
                self.classes[self.bounds[bucket]:self.bounds[bucket + 1]] = np.frombuffer(classes, np.uint8)

    def labels(self, kind: type = np.int64) -> np.ndarray:
        return np.append(self.classes, [RARE, END]).astype(kind)[self.codes]

    def neighbours(self) -> pa.Table:
        """To each bucket: its words, their classes, and how often which class is before and after them."""
        # Narrow numbers sort in half the time.
        kind = np.int32 if len(self.keys) * 2 * ALL_CLASSES < 1 << 31 else np.int64
        label, common = self.labels(kind), self.codes < len(self.keys)
        word = self.codes[common].astype(kind) * kind(2 * ALL_CLASSES)
        spots, times = np.unique(np.concatenate([word + np.roll(label, 1)[common],
                                                 word + np.roll(label, -1)[common] + kind(ALL_CLASSES)]), return_counts=True)
        first = np.searchsorted(spots, np.arange(len(self.keys) + 1, dtype=kind) * kind(2 * ALL_CLASSES))
        sides, sizes, times = (spots % (2 * ALL_CLASSES)).astype(np.uint8), np.diff(first).astype(np.uint8), times.astype(np.int32)
        filled = [b for b in range(len(self.bounds) - 1) if self.bounds[b] < self.bounds[b + 1]]
        words = [slice(self.bounds[b], self.bounds[b + 1]) for b in filled]
        spans = [slice(first[w.start], first[w.stop]) for w in words]
        columns = {"keys": (self.keys, words), "classes": (self.classes, words), "sizes": (sizes, words),
                   "sides": (sides, spans), "times": (times, spans)}
        return pa.table({"bucket": pa.array(filled, pa.int32()), "chunk": pa.array([self.number] * len(filled), pa.int32()),
                         **{name: pa.array([values[part].tobytes() for part in cuts], pa.binary())
                            for name, (values, cuts) in columns.items()}})


NEIGHBOURS = "bucket int, chunk int, keys binary, classes binary, sizes binary, sides binary, times binary"
CLASSES_FOUND = "bucket int, chunk int, classes binary, moved long, words long, sizes array<bigint>"


def exchange_gains(word: np.ndarray, side: np.ndarray, times: np.ndarray, own: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Log likelihood that each word would add to each class, were it taken out of its own.

    Row by row, ``word`` has ``times`` neighbours of one class before it (``side`` is
    that class) or after it (``side`` is the class plus the number of all classes).
    Rows are in order of ``word``, and every word has some.  Cells that a word shares
    with itself count as those of its neighbours do.

    Most rows have few ``times``, so many are alike but for the word's own class: what
    they add is worked out once.
    """
    def more(cells: np.ndarray, by: np.ndarray) -> np.ndarray:
        return _f(cells + by) - _f(cells)

    learned = np.arange(CLASSES)
    gains = np.zeros((len(own), CLASSES))
    cells = np.concatenate([table[:, :CLASSES], table[:CLASSES].T])
    amount = np.bincount(word, times * (side < ALL_CLASSES), len(own))[:, None]
    at_home = own[:, None] == learned
    for low in range(0, len(word), GAIN_ROWS):
        part = slice(low, low + GAIN_ROWS)
        alike, row = np.unique(times[part] * len(cells) + side[part], return_inverse=True)
        found = more(cells[alike % len(cells)], (alike // len(cells))[:, None].astype(float))[row]
        home = own[word[part]]
        inside = np.flatnonzero(home < CLASSES)
        by, home = times[part][inside].astype(float), home[inside]
        found[inside, home] = more(np.maximum(cells[side[part][inside], home] - by, 0), by)
        first = np.flatnonzero(np.diff(word[part], prepend=-1))
        gains[word[part][first]] += np.add.reduceat(found, first)
    for sums in (table.sum(axis=1)[:CLASSES], table.sum(axis=0)[:CLASSES]):
        gains -= more(np.maximum(sums - amount * at_home, 0), amount)
    return gains


def _move(messages: pa.Table, table: np.ndarray, sweep: int) -> pa.Table:
    """Let the words of a bucket move, and tell each chunk the classes of its words.

    Words that follow each other would undo each other's moves, so after the first
    sweep every other word stays, in turn.
    """
    rows = messages.to_pylist()

    def all_of(name: str, kind: type) -> np.ndarray:
        return np.concatenate([np.frombuffer(r[name], kind) for r in rows])

    keys, place = np.unique(all_of("keys", np.uint64), return_inverse=True)
    own = np.zeros(len(keys), np.int64)
    own[place] = all_of("classes", np.uint8)
    spots = np.repeat(place, all_of("sizes", np.uint8)) * 2 * ALL_CLASSES + all_of("sides", np.uint8)
    spots, times, _ = _sum_by_key(spots, all_of("times", np.int32))
    word, side = spots // (2 * ALL_CLASSES), spots % (2 * ALL_CLASSES)
    gains = exchange_gains(word, side, times, own, table)
    best = gains.argmax(axis=1)
    settled = own < CLASSES
    stays = gains[np.arange(len(keys)), np.minimum(own, CLASSES - 1)] + 1e-9 >= gains.max(axis=1)
    stays |= (keys + np.uint64(sweep)) % np.uint64(2) == 0
    chosen = np.where(settled & stays, own, best)
    total = np.bincount(word, times * (side < ALL_CLASSES), len(keys))
    sizes = np.stack([np.bincount(chosen, total, CLASSES), np.bincount(chosen, minlength=CLASSES)]).astype(np.int64)
    parts = np.split(chosen[place].astype(np.uint8), np.cumsum([len(r["keys"]) // 8 for r in rows])[:-1])
    return pa.table({
        "bucket": pa.array([rows[0]["bucket"]] * (len(rows) + 1), pa.int32()),
        "chunk": pa.array([r["chunk"] for r in rows] + [None], pa.int32()),
        "classes": pa.array([p.tobytes() for p in parts] + [None], pa.binary()),
        "moved": pa.array([None] * len(rows) + [int((chosen != own).sum())], pa.int64()),
        "words": pa.array([None] * len(rows) + [len(keys)], pa.int64()),
        "sizes": pa.array([None] * len(rows) + [sizes.ravel().tolist()], pa.list_(pa.int64()))})


def exchange_in_corpus(coded: DataFrame, buckets: int, start: tuple[np.ndarray, np.ndarray],
                       steps: np.ndarray) -> tuple[DataFrame, np.ndarray]:
    """Exchange all common words: their classes by chunk and bucket, and the class pairs.

    ``start`` has the words that have a class already, in order, and their classes;
    ``steps`` counts the class pairs under them.  In each sweep every word weighs its
    move against the pairs counted under all words' present classes.
    """
    by_chunk, found = coded.groupBy("chunk"), None
    for sweep in range(CORPUS_SWEEPS):
        if found is None:
            messages = by_chunk.applyInArrow(lambda t: _Coded(t, buckets, None, start).neighbours(), NEIGHBOURS)
        else:
            messages = by_chunk.cogroup(answers).applyInArrow(
                lambda t, a: _Coded(t, buckets, a, start).neighbours(), NEIGHBOURS)
        found = freeze(messages.groupBy("bucket").applyInArrow(
            lambda t: _move(t, steps, sweep), CLASSES_FOUND), "classes")
        answers = found.where("chunk is not null").select("bucket", "chunk", "classes").groupBy("chunk")
        steps = _pair_table(by_chunk.cogroup(answers).applyInArrow(
            lambda t, a: _pairs(_Coded(t, buckets, a, start).labels(), ALL_CLASSES),
            "before long, after long, count long"), ALL_CLASSES)
        moved, words = found.agg(F.sum("moved"), F.sum("words")).first()
        if (moved or 0) <= SETTLED * (words or 0):
            break
    return found, steps


def score_documents(docs: DataFrame, is_training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a class bigram model and a word model.

    Words are runs without white space, with A-Z folded to a-z; every text ends with
    one more token.  All statistics cover all rows for which ``is_training`` holds;
    null counts as false.  Returns ``id_col``, ``n_tokens``, ``n_known`` (tokens that
    occur in training), ``train_tokens``, ``base_score`` (independent words, half a
    count added to each and to one unknown word) and ``score``, one row per input row.
    Null texts are empty and score their end only.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"),
                       F.coalesce(is_training, F.lit(False)).alias("train"))
    dealt, buckets = chunks.deal(docs, "text", "doc", "train")
    by_chunk = dealt.groupBy("chunk")

    def count(table: pa.Table) -> pa.Table:
        own = _Chunk(table, buckets)
        counts = np.bincount(own.word, own.train[own.words.owners()], len(own.distinct)).astype(np.int32)
        return own.by_bucket(keys=lambda part: own.distinct[part], counts=lambda part: counts[part])

    counts = freeze(by_chunk.applyInArrow(count, "bucket int, chunk int, keys binary, counts binary")
                    .groupBy("bucket").applyInArrow(_count_answers, COUNT_ANSWER), "counts")
    ends = docs.where("train").count()
    sums = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("total", "seen", "rare", "rare_seen")]).first()
    tokens, types = sums.total + ends, sums.seen + (ends > 0)
    best = (counts.where("chunk is null").select(F.inline("best")).where(F.col("count") >= LEAST_COUNT)
            .orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS).collect())
    frequent = np.array([r.word for r in best], np.int64).view(np.uint64)
    by_hash = np.argsort(frequent)

    def encode(table: pa.Table, answers: pa.Table) -> pa.Table:
        """The training texts as numbers of common words, and the pairs of the most frequent ones."""
        own = _Chunk(table, buckets, answers)
        owners, word = own.tokens()
        common = own.counts >= LEAST_COUNT
        keys = own.distinct[common]
        number = np.where(common, np.cumsum(common) - 1, len(keys))
        codes = np.append(number, len(keys) + 1)[word][own.train[owners]]
        label = np.full(len(keys) + 2, len(frequent))
        known = np.flatnonzero(chunks.among(keys, frequent[by_hash]))
        label[known] = by_hash[np.searchsorted(frequent[by_hash], keys[known])]
        label[-1] = len(frequent) + 1
        pairs = _pairs(label[codes], len(frequent) + 2).to_struct_array().combine_chunks()
        return pa.table({"chunk": pa.array([own.number], pa.int32()), "keys": pa.array([keys.tobytes()], pa.binary()),
                         "codes": pa.array([codes.astype(np.int32).tobytes()], pa.binary()),
                         "pairs": pa.ListArray.from_arrays([0, len(pairs)], pairs)})

    known = counts.where("chunk is not null").select("bucket", "chunk", "counts", F.lit(None).cast("binary").alias("classes"))
    coded = freeze(by_chunk.cogroup(known.groupBy("chunk")).applyInArrow(
        encode, "chunk int, keys binary, codes binary, pairs array<struct<before: long, after: long, count: long>>"), "coded")
    pairs = _pair_table(coded.select(F.inline("pairs")), len(frequent) + 2)
    classes = exchange_clusters(pairs)
    member = np.eye(ALL_CLASSES)[np.append(classes, [RARE, END]).astype(int)]
    chosen, steps = exchange_in_corpus(
        coded.select("chunk", "keys", "codes"), buckets, (frequent[by_hash], classes[by_hash]), member.T @ pairs @ member)
    sizes = np.zeros(2 * CLASSES, np.int64)
    for row in chosen.select(F.posexplode("sizes")).groupBy("pos").agg(F.sum("col").alias("n")).collect():
        sizes[row.pos] = row.n
    answers = known.union(chosen.where("chunk is not null").select(
        "bucket", "chunk", F.lit(None).cast("binary").alias("counts"), "classes")).groupBy("chunk")

    share = (steps.sum(axis=0) + 0.5) / (steps.sum() + 0.5 * ALL_CLASSES)
    change = np.log10((steps + PRIOR * share) / (steps.sum(axis=1, keepdims=True) + PRIOR))
    # Half a count for each word of a class, and for the unknown word among the rare ones.
    mass = np.append(sizes[:CLASSES] + 0.5 * sizes[CLASSES:], sums.rare + 0.5 * (sums.rare_seen + 1))
    mass = np.log10(np.maximum(mass, 0.5))
    base = np.log10(tokens + 0.5 * (types + 1))

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        own = _Chunk(table, buckets, answers)
        owners, word = own.tokens()
        label = np.append(own.classes, END)[word]
        before = np.roll(label, 1)
        before[:1] = END
        seen = np.append(own.counts, ends)[word]
        amount = np.log10(seen + 0.5)
        inside = np.where(label == END, 0.0, amount - np.append(mass, 0.0)[label])
        texts = len(own.train)
        return pa.table({
            "doc": table.column("doc"),
            "n_tokens": own.words.counts + 1,
            "n_known": np.bincount(owners, seen > 0, texts).astype(np.int64),
            "train_tokens": np.full(texts, tokens),
            "base_score": np.bincount(owners, amount - base, texts),
            "score": np.bincount(owners, change[before, label] + inside, texts)})

    kind = docs.schema["doc"].dataType.simpleString()
    return by_chunk.cogroup(answers).applyInArrow(
        score, f"doc {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    ).withColumnRenamed("doc", id_col)
