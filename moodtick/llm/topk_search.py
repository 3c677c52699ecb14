"""Exact nearest neighbours by inner product, found with score histograms.

All scores of a query are counted in a histogram over a score range, summed over
all blocks of candidates.  The bin that holds the k-th best score becomes the next,
narrower range, until the k-th score itself is known.  Scores are then computed
once more and only those that reach it are kept.  No list of candidates is ever
cut on a guess.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtick.session import freeze

QUERY_BLOCK = 512
CANDIDATE_BLOCK = 4096
BINS = 256


def _blocks(vectors: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """Vectors packed into rows of about ``size``; their ids and values as bytes."""
    count = vectors.count() // size + 1

    def pack(table: pa.Table) -> pa.Table:
        vectors = table.column("vector").to_pylist()
        width = max(map(len, vectors))
        values = np.zeros((len(vectors), width), np.float64)
        for row, vector in zip(values, vectors):
            row[:len(vector)] = vector
        ids = table.column("id").to_numpy()
        return pa.table({"block": table.column("block")[:1], "ids": pa.array([ids.tobytes()], pa.binary()),
                         "values": pa.array([values.astype("<f4" if np.abs(values).max(initial=0) < 2 ** 24 else "<f8")
                                             .tobytes()], pa.binary()),
                         "width": pa.array([width], pa.int32())})

    packed = (vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
              .groupBy("block").applyInArrow(pack, "block int, ids binary, values binary, width int"))
    return freeze(packed, name), count


def _matrix(row: dict) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row["ids"], np.int64)
    kind = "<f4" if len(row["values"]) == 4 * len(ids) * row["width"] else "<f8"
    return ids, np.frombuffer(row["values"], kind).reshape(len(ids), row["width"])


def _scores(query: dict, candidate: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids and all scores of two blocks; a query's own row scores minus infinity."""
    (query_ids, a), (ids, b) = _matrix(query), _matrix(candidate)
    width = min(a.shape[1], b.shape[1])
    most = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * width
    kind = np.float32 if most < 2 ** 24 else np.float64
    scores = (a[:, :width].astype(kind) @ b[:, :width].T.astype(kind)).astype(np.float64)
    scores[query_ids[:, None] == ids] = -np.inf
    return query_ids, ids, scores


def top_k_by_inner_product(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                           vector_col: str = "embedding", scale: float = 64.0) -> DataFrame:
    """The ``k`` best other rows of each query, over vectors of whole numbers.

    Each component x becomes floor(``scale`` * x); scores are inner products of
    these.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``;
    equal scores go to the smaller id, and with fewer than ``k`` other rows all
    are returned.  Rows with a null id, a null vector, or a null, NaN or infinite
    component take no part.  Vectors of different lengths are compared over their
    common components.  Other columns are ignored.  Results are exact while
    scores stay below 2 to the power 53.
    """
    usable = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    whole = vectors.where(F.col(id_col).isNotNull() & F.coalesce(usable, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), is_query.alias("is_query"),
        F.transform(vector_col, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double")).alias("vector"))
    queries, query_blocks = _blocks(whole.where("is_query").drop("is_query"), QUERY_BLOCK, "queries")
    candidates, _ = _blocks(whole.drop("is_query"), CANDIDATE_BLOCK, "candidates")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    reach = int(whole.agg(F.max(norm)).first()[0] or 0) ** 2 * 1.001 + 2 * (whole.count() > 0) + 2
    reach = int(reach + 2 * np.sqrt(reach))
    pairs = candidates.select(*[F.col(c).alias(f"c_{c}") for c in candidates.columns],
                              F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("block"))

    def over_pairs(state: DataFrame, each: Callable, schema: str) -> DataFrame:
        """Run ``each`` on every pair of a query block, with its state, and a candidate block."""

        def run(batches):
            for batch in batches:
                for row in batch.to_pylist():
                    found = each(row, {c: row[f"c_{c}"] for c in ("ids", "values", "width")})
                    if found is not None:
                        yield found

        return pairs.join(queries.join(state, "block"), "block").repartition(
            "block", "c_block").mapInArrow(run, schema)

    def narrow(width: int, bins: int) -> Callable:
        def counted(query: dict, candidate: dict) -> pa.RecordBatch:
            _, _, scores = _scores(query, candidate)
            low = np.frombuffer(query["low"], np.int64)
            number = np.floor((scores - low[:, None]) / width)
            inside = (number >= 0) & (number < bins)
            cell = np.where(inside, number, 0).astype(np.int64) + np.arange(len(low))[:, None] * bins
            counts = np.bincount(cell[inside], minlength=len(low) * bins)
            return pa.record_batch({"block": pa.array([query["block"]], pa.int32()),
                                    "low": pa.array([query["low"]], pa.binary()),
                                    "wanted": pa.array([query["wanted"]], pa.binary()),
                                    "counts": pa.array([counts.tobytes()], pa.binary())})

        return counted

    def refine(width: int, bins: int) -> Callable:
        def refined(table: pa.Table) -> pa.Table:
            low = np.frombuffer(table.column("low")[0].as_py(), np.int64)
            wanted = np.frombuffer(table.column("wanted")[0].as_py(), np.int64)
            counts = sum(np.frombuffer(c.as_py(), np.int64) for c in table.column("counts")).reshape(-1, bins)
            best_first = np.cumsum(counts[:, ::-1], axis=1)
            place = np.minimum((best_first < wanted[:, None]).sum(axis=1), bins - 1)
            above = np.where(place > 0, best_first[np.arange(len(low)), place - 1], 0)
            return pa.table({"block": table.column("block")[:1],
                             "low": pa.array([(low + (bins - 1 - place) * width).tobytes()], pa.binary()),
                             "wanted": pa.array([(wanted - above).tobytes()], pa.binary())})

        return refined

    def start(batches):
        for batch in batches:
            for row in batch.to_pylist():
                count = len(row["ids"]) // 8
                yield pa.record_batch({
                    "block": pa.array([row["block"]], pa.int32()),
                    "low": pa.array([np.full(count, -reach, np.int64).tobytes()], pa.binary()),
                    "wanted": pa.array([np.full(count, k, np.int64).tobytes()], pa.binary())})

    state = queries.mapInArrow(start, "block int, low binary, wanted binary")
    span = 2 * reach + 1
    while span > 1:
        width = -(-span // BINS)
        bins = -(-span // width)
        counts = over_pairs(state, narrow(width, bins), "block int, low binary, wanted binary, counts binary")
        state = freeze(counts.groupBy("block").applyInArrow(
            refine(width, bins), "block int, low binary, wanted binary"), "ranges")
        span = width

    def reached(query: dict, candidate: dict) -> pa.RecordBatch | None:
        """All better scores, and the smallest ids of those equal to the k-th."""
        query_ids, ids, scores = _scores(query, candidate)
        order = np.argsort(ids)
        ids, scores = ids[order], scores[:, order]
        low, wanted = np.frombuffer(query["low"], np.int64), np.frombuffer(query["wanted"], np.int64)
        equal = scores == low[:, None]
        keep = (scores > low[:, None]) | equal & (np.cumsum(equal, axis=1) <= wanted[:, None])
        row, column = np.nonzero(keep)
        return pa.record_batch({"query_id": query_ids[row], "vec_id": ids[column],
                                "score": scores[row, column].astype(np.int64)})

    found = over_pairs(state, reached, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
