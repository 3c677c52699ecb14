"""Frequent phrases of a corpus, and those whose words belong together.

Texts become shards of word numbers with breaks between their pieces.  Each shard
gets a bidirectional FM-index: the Burrows-Wheeler transforms of its text and of the
reversed text.  A phrase is an interval of both; one step extends all intervals of a
shard by a word to the left or right and tells each longer phrase's count.

Counts are summed over the shards.  A phrase can only be frequent if its words and
word pairs are, so words are counted first, then pairs of frequent words, then longer
phrases; before each step the texts are cut where nothing frequent is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from moodtick.llm.chunks import among
from moodtick.operators.joins import broadcast_if_small
from moodtick.session import freeze

SHARD_BYTES = 16 << 20
# A row holds one word or two numbers, so a side of this size takes some 50 MB.
SMALL_ROWS = 1_000_000
RANKING_SALTS = 32

IN_WORD, GAP, BREAK = 0, 1, 2
KIND = np.full(256, IN_WORD, np.uint8)
KIND[[0x20, 0x09]] = GAP
KIND[list(b".,;:!?\n\v\f\r")] = BREAK
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

SHARDS = pa.schema([("shard", pa.int64()), ("lang", pa.string()), ("word", pa.binary()),
                    ("number", pa.int32()), ("n", pa.int64()), ("text", pa.binary())])


def numbered_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The distinct lower-cased words, and the texts as numbers from 1 into them, 0 at breaks."""
    raw = LOWER[np.frombuffer(b"\n".join(texts), np.uint8)]
    kind = KIND[raw]
    inside = kind == IN_WORD
    edges = np.diff(inside, prepend=False, append=False).nonzero()[0]
    starts, ends = edges[::2], edges[1::2]
    bounds = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts),
                                  [None, pa.py_buffer(bounds), pa.py_buffer(raw[inside])]).dictionary_encode()
    pieces = np.cumsum(kind == BREAK)[starts]
    text = np.zeros(len(starts) + int((np.diff(pieces) > 0).sum()) + 2, np.int32)
    text[np.arange(1, len(starts) + 1) + np.cumsum(np.diff(pieces, prepend=pieces[:1]) > 0)] = \
        words.indices.to_numpy() + 1
    return words.dictionary, text


def _packed(text: np.ndarray) -> bytes:
    """Numbers compressed by byte planes, of which the upper ones are nearly constant."""
    return pa.compress(text.view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(packed: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * count, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view(np.int32).ravel()


def _to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A shard's words, one row each, and a row with its text, for every language and
    about ``SHARD_BYTES`` of texts."""
    shard = TaskContext.get().partitionId() << 32
    held: dict[str, list[bytes]] = {}
    size = 0

    def rows() -> Iterator[pa.RecordBatch]:
        nonlocal shard
        for lang, texts in held.items():
            words, text = numbered_words(texts)
            count = len(words)
            column = {"shard": pa.array(np.full(count + 1, shard)), "lang": pa.array([lang] * (count + 1)),
                      "word": pa.array([*words.to_pylist(), None], pa.binary()),
                      "number": pa.array(np.arange(1, count + 2), pa.int32()),
                      "n": pa.array([*np.bincount(text, minlength=count + 1)[1:], len(text)], pa.int64()),
                      "text": pa.array([None] * count + [_packed(text)], pa.binary())}
            yield from pa.table(column, SHARDS).to_batches()
            shard += 1

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary())):
            held.setdefault(lang, []).append(text.as_py())
            size += len(held[lang][-1])
            if size >= SHARD_BYTES:
                yield from rows()
                held, size = {}, 0
    yield from rows()


def _depth_order(text: np.ndarray, depth: int) -> np.ndarray:
    """The places of a text in the order of the ``depth`` words from there on."""
    rank, span = text.astype(np.int64), 1
    while True:
        ahead = np.zeros_like(rank)
        ahead[:max(0, len(rank) - span)] = rank[span:]
        pairs = rank * (rank.max(initial=0) + 1) + ahead
        order = np.argsort(pairs, kind="stable")
        span *= 2
        if span >= depth:
            return order
        ordered = pairs[order]
        rank[order] = np.cumsum(np.diff(ordered, prepend=ordered[:1]) != 0)


class _Side:
    """The transform of a text: the word before each place in sorted order, and the
    place in that order to which a step onto this word leads."""

    def __init__(self, text: np.ndarray, depth: int):
        self.before = text[_depth_order(text, depth) - 1]
        self.step = np.empty(len(text), np.int64)
        self.step[np.argsort(self.before, kind="stable")] = np.arange(len(text))


class PhraseIndex:
    """A bidirectional FM-index of a text for phrases of up to ``depth`` words.

    Phrases are held as ``words``, one array for each position, their intervals'
    starts in the order of the text and of the reversed text, and their counts.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self.text, self.depth, self.sides = text, depth, {}
        counts = np.bincount(text, minlength=1)
        starts = np.cumsum(counts) - counts
        self.words = [np.flatnonzero(counts[1:]) + 1]
        self.starts = [starts[self.words[0]]] * 2
        self.counts = counts[self.words[0]]

    def extend(self, right: bool, ends: bool = False) -> None:
        """Replace the phrases by all that are one word longer on one side.

        With ``ends`` a break counts as a word 0; such phrases can't be extended again.
        """
        if right not in self.sides:
            self.sides[right] = _Side(self.text[::-1] if right else self.text, self.depth)
        side, own, other = self.sides[right], self.starts[right], self.starts[not right]
        first = np.cumsum(self.counts) - self.counts
        phrase = np.repeat(np.arange(len(self.counts)), self.counts)
        rows = np.arange(len(phrase)) + np.repeat(own - first, self.counts)
        key = phrase * (int(self.text.max(initial=0)) + 1) + side.before[rows]
        order = np.argsort(key, kind="stable")
        heads = np.flatnonzero(np.diff(key[order], prepend=-1))
        counts = np.diff(heads, append=len(order))
        word, phrase = side.before[rows[order[heads]]], phrase[order[heads]]
        starts = side.step[rows[order[heads]]], other[phrase] + heads - first[phrase]
        real = (word > 0) | ends
        words = [w[phrase[real]] for w in self.words]
        self.words = [*words, word[real]] if right else [word[real], *words]
        self.starts = [s[real] for s in (reversed(starts) if right else starts)]
        self.counts = counts[real]


def _without_idle_breaks(text: np.ndarray) -> np.ndarray:
    """One break where several follow each other, and one at each end."""
    text = np.concatenate([[0], text, [0]]).astype(np.int32)
    return text[np.diff(text != 0, prepend=True) | (text != 0)]


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number for two word ids."""
    return first.astype(np.int64) << 32 | second


def _cut_at_rare_pairs(text: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The text's runs of words in which all neighbours are frequent pairs."""
    good = among(_pair_keys(text[:-1], text[1:]), np.sort(pairs)) & (text[:-1] > 0) & (text[1:] > 0)
    paired = np.concatenate([good, [False]]) | np.concatenate([[False], good])
    text = np.where(paired, text, 0)
    return _without_idle_breaks(np.insert(text, np.flatnonzero(~good) + 1, 0))


def _compact(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids of a text, 0 first, and the text as places among them."""
    ids, places = np.unique(text, return_inverse=True)
    return ids, places.astype(np.int32)


def _pairs(shard: pa.Table, words: pa.Table) -> pa.Table:
    """How often a shard has each pair of frequent words, and its text by word ids."""
    row = shard.to_pylist()[0]
    ids = np.zeros(row["number"], np.int32)
    ids[words.column("number").to_numpy()] = words.column("id").to_numpy()
    text = _without_idle_breaks(ids[_unpacked(row["text"], row["n"])])
    ids, places = _compact(text)
    index = PhraseIndex(places, 2)
    index.extend(right=False)
    count = len(index.counts)
    return pa.table({"shard": pa.array(np.full(count + 1, row["shard"]), pa.int64()),
                     "pair": pa.array([*_pair_keys(*(ids[word] for word in index.words)), None], pa.int64()),
                     "n": pa.array(np.append(index.counts, len(text)), pa.int64()),
                     "text": pa.array([None] * count + [_packed(text)], pa.binary())})


def _longer_phrases(shard: pa.Table, told: pa.Table) -> pa.Table:
    """How often a shard has each run of four words, or of three before a break, whose
    neighbours are frequent pairs."""
    row = shard.to_pylist()[0]
    text = _cut_at_rare_pairs(_unpacked(row["text"], row["n"]), pc.list_flatten(told.column("pairs")).to_numpy())
    ids, places = _compact(text)
    index = PhraseIndex(places, 4)
    index.extend(right=False)
    index.extend(right=True)
    index.extend(right=True, ends=True)
    words = [ids[word] for word in index.words]
    return pa.table({"pair": pa.array(_pair_keys(*words[:2]), pa.int64()), "third": pa.array(words[2], pa.int32()),
                     "fourth": pa.array(words[3], pa.int32()), "n": pa.array(index.counts, pa.int64())})


def _numbered(rows: DataFrame, name: str) -> DataFrame:
    """The rows written with an ``id`` that counts from 1 without gaps."""
    written = freeze(rows.withColumn("place", F.monotonically_increasing_id()), name)
    part = F.shiftright("place", 33)  # Spark puts the partition above these bits
    ends = written.groupBy(part.alias("part")).agg(F.max("place").alias("last")).orderBy("part").collect()
    before, total = {}, 0
    for row in ends:
        before[row["part"]] = total - (row["part"] << 33) + 1
        total += row["last"] - (row["part"] << 33) + 1
    starts = [F.lit(before.get(i, 0)) for i in range(max(before, default=0) + 1)]
    return written.withColumn("id", (F.col("place") + F.get(F.array(*starts), part)).cast("int")).drop("place")


def frequent_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                     least: int = 30) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The words and phrases that occur at least ``least`` times in their language.

    Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and line ends;
    words are what spaces and tabs separate, and no phrase leaves its piece.  A null
    text is empty and a null language ``und``; other columns are ignored, and repeated
    rows count again.  A text has to fit into a task.

    Returns three tables: words (``id``, ``lang``, ``word``, ``n``), phrases of one
    to four words (``ids``, ``n``), and the number of all words of each language
    (``lang``, ``n``).
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    shards = freeze(texts.mapInArrow(
        _to_shards, "shard long, lang string, word binary, number int, n long, text binary"), "phrase-shards")
    counted = shards.where("word IS NOT NULL")
    words = _numbered(counted.groupBy("lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least),
                      "frequent-words")
    known = (counted.select("shard", "lang", "word", "number")
             .join(broadcast_if_small(words.select("lang", "word", "id"), SMALL_ROWS), ["lang", "word"])
             .select("shard", "number", "id"))
    texts = _by_shard(shards, "number", "n", "text")
    pairs = freeze(texts.cogroup(known.groupBy("shard")).applyInArrow(
        _with_text(_pairs, "shard", "pair", "n", "text"), "shard long, pair long, n long, text binary"), "word-pairs")
    frequent = freeze(pairs.where("pair IS NOT NULL").groupBy("pair").agg(F.sum("n").alias("n"))
                      .where(F.col("n") >= least), "frequent-pairs")
    often = broadcast_if_small(frequent.select("pair", F.lit(True).alias("often")), SMALL_ROWS)
    told = (pairs.where("pair IS NOT NULL").select("shard", "pair").join(often, "pair", "left")
            .groupBy("shard").agg(F.collect_list(F.when(F.col("often"), F.col("pair"))).alias("pairs")))
    runs = (_by_shard(pairs, "n", "text").cogroup(told.groupBy("shard"))
            .applyInArrow(_with_text(_longer_phrases, "pair", "third", "fourth", "n"),
                          "pair long, third int, fourth int, n long"))
    # Runs with the same three words meet once; both lengths are counted there.
    longer = (runs.repartition("pair", "third")
              .select("pair", "third", F.explode(F.array_distinct(F.array("fourth", F.lit(0)))).alias("fourth"), "n")
              .groupBy("pair", "third", "fourth").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    none = F.lit(0)
    phrases = (words.select(F.array("id").alias("ids"), "n")
               .unionByName(frequent.select(_ids(none, none).alias("ids"), "n"))
               .unionByName(longer.select(_ids(F.col("third"), F.col("fourth")).alias("ids"), "n")))
    return words, freeze(phrases, "frequent-phrases"), counted.groupBy("lang").agg(F.sum("n").alias("n"))


def _ids(third: Column, fourth: Column) -> Column:
    """The word ids of a pair and of up to two more words, 0 for none."""
    first, second = F.shiftright("pair", 32), F.col("pair").bitwiseAND((1 << 32) - 1)
    return F.array_remove(F.array(first.cast("int"), second.cast("int"), third, fourth), 0)


def _by_shard(rows: DataFrame, *columns: str) -> GroupedData:
    """The shards' texts, under new names as they are joined with rows of the same table."""
    return rows.where("text IS NOT NULL").select(*[F.col(c).alias(c) for c in ("shard", *columns)]).groupBy("shard")


def _with_text(count, *columns: str):
    """``count`` for shards that have a text, as all have; Spark also asks with neither side."""
    return lambda shard, known: count(shard, known) if len(shard) else pa.table({c: [] for c in columns})


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30,
                 top: int = 2000, covered_percent: int = 80) -> DataFrame:
    """Each language's ``top`` phrases whose words occur together more than apart.

    A phrase with count ``a`` is cut after each word into parts with counts ``l`` and
    ``r``; its score is the smallest ``floor(2000000 a / (l + r))``, ties to the first
    cut.  A phrase is left out if a longer frequent one around it has at least
    ``covered_percent`` of its count.  Ranks go by score, count, then the phrase's bytes.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (the language's
    words) and ``score``.  See :func:`frequent_phrases` for how texts are read.
    """
    words, counts, totals = frequent_phrases(docs, text_col, lang_col, least)
    phrases = counts.where(F.size("ids") > 1)
    part = lambda side: counts.select(F.col("ids").alias(side), F.col("n").alias(f"n_{side}"))
    score = F.expr("CAST(n AS DECIMAL(20, 0)) * 2000000 DIV (n_head + n_tail)")
    scored = (phrases.select("ids", "n", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
              .withColumn("head", F.slice("ids", F.lit(1), F.col("k")))
              .withColumn("tail", F.slice("ids", F.col("k") + 1, F.size("ids")))
              .join(part("head"), "head").join(part("tail"), "tail")
              .groupBy("ids", "n")
              .agg(F.min(F.struct(score.alias("score"), "k", "n_head", "n_tail")).alias("cut")))
    # What a phrase two words longer covers, the one between them covers as well.
    inner = F.array(F.slice("ids", F.lit(1), F.size("ids") - 1), F.slice("ids", F.lit(2), F.size("ids") - 1))
    around = (phrases.where(F.size("ids") > 2).select(F.explode(inner).alias("ids"), F.col("n").alias("longer"))
              .groupBy("ids").agg(F.max("longer").alias("longer")))
    kept = (scored.join(around, "ids", "left")
            .where(F.coalesce(F.col("longer"), F.lit(0)) * 100 < F.col("n") * covered_percent))
    spelled = (kept.select("ids", F.posexplode("ids").alias("place", "id"))
               .join(words.select("id", "lang", "word"), "id")
               .groupBy("ids").agg(F.first("lang").alias("lang"),
                                   F.sort_array(F.collect_list(F.struct("place", "word"))).alias("words"))
               .select("ids", "lang", F.array_join(
                   F.transform("words", lambda w: w["word"].cast("string")), " ").alias("phrase")))
    found = kept.join(spelled, "ids").select(
        "lang", "phrase", F.col("n").alias("a"), F.col("cut.n_head").alias("l"), F.col("cut.n_tail").alias("r"),
        F.col("cut.score").alias("score"))
    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    salt = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_SALTS))
    for keys in (["lang", salt], ["lang"]):  # a language's phrases are thinned out in parts before they meet
        found = (found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best)))
                 .where(F.col("rank") <= top))
    return found.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
