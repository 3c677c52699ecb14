"""The live board equals the batch report, however its topics are cut and restarted."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from moodtick.operators import prices
from moodtick.session import job_folder
from moodtick.sources import tables
from moodtick.streaming import boards


def by_key(board):
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in board.collect()}
    assert len(rows) == board.count()
    return rows


def assert_same_board(found, expected):
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        for a, b in zip(found[key], values):
            assert a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12), (key, found[key], values)


def test_running_sums_over_many_batches_and_a_replay(spark):
    sums = boards.RunningSums(job_folder(spark, "sums"), "k string, n long", ("k",))
    assert sums.read(spark).count() == 0
    for batch in range(9):
        for _ in range(2 if batch in (3, 6) else 1):
            sums.add(spark.createDataFrame([("a", batch), (None, 1), ("gone", (-1) ** batch)], "k string, n long"), batch)
    assert {r.k: r.n for r in sums.read(spark).collect()} == {"a": 36, None: 9, "gone": 1}


def test_changes_of_first_rows_with_odd_values(spark):
    schema, folder = "k string, at double, name string", job_folder(spark, "first-rows")
    rows = spark.readStream.schema(schema).parquet(f"{folder}/in*")
    changes = boards.changes_of_first(rows, ["k"], [F.col("at"), F.col("name")], F.struct("name"))
    # Spark hands each key's rows to Python one column at a time: the key and all the rest.
    assert changes._jdf.queryExecution().analyzed().child().output().size() == 2
    nan, inf = float("nan"), float("inf")
    first = [("a", nan, "x"), ("b", inf, 'é"\n'), ("c", None, None), ("d", -inf, "kept"), (None, 1.0, "no key")]
    second = [("a", inf, "y"), ("b", 5.0, ""), ("c", nan, "w"), ("d", 0.0, "late"), (None, 1.0, "no key"), ("b", 6.0, "v")]
    for part, values in enumerate((first, second)):
        spark.createDataFrame(values, schema).coalesce(1).write.parquet(f"{folder}/in{part}")
        (changes.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/checkpoint")
         .foreachBatch(lambda batch, i: batch.write.parquet(f"{folder}/out/batch={i}"))
         .trigger(availableNow=True).start().awaitTermination())
    found = spark.read.parquet(f"{folder}/out").withColumn("name", F.get_json_object("row", "$.name"))
    expected = [(0, 1, "x"), (0, 1, 'é"\n'), (0, 1, None), (0, 1, "kept"), (0, 1, "no key"),
                (1, -1, "x"), (1, 1, "y"), (1, -1, 'é"\n'), (1, 1, ""), (1, -1, None), (1, 1, "w")]
    assert sorted(map(str, expected)) == sorted(str((r.batch, r.weight, r.name)) for r in found.collect())
