"""Strict decoding of JSON messages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodtick.functions.values import decode_message, is_json_object

SCHEMA = T.StructType().add("a", "string").add("b", "double")
# Deliberately broken values, made up for this test.
CASES = [
    ('{"a":"x","b":1.5}', (True, "x", 1.5)), ('{"a":1,"b":"NaN"}', (True, None, None)),
    ('{"a":{"c":1},"b":2}', (True, None, 2.0)), ("", (False, None, None)), (" ", (False, None, None)),
    ('{"a":"x"} trailing', (False, None, None)), ('{"a":"x"}{"a":"y"}', (False, None, None)),
    ('{"a":"x"},{"a":"y"}', (False, None, None)), ("{'a':'x'}", (False, None, None)), ("[1]", (False, None, None)),
    (None, (False, None, None)), ("null", (False, None, None)), ('{"b":NaN}', (False, None, None))]


@pytest.fixture(scope="module")
def decoded(spark):
    frame = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(CASES)], "i int, t string")
    message = decode_message(F.encode("t", "UTF-8"), SCHEMA)
    rows = frame.select("i", is_json_object(F.col("t")).alias("ok"), message.alias("m")).select("i", "ok", "m.*")
    return {row.i: tuple(row)[1:] for row in rows.collect()}


@pytest.mark.parametrize("number", range(len(CASES)))
def test_only_whole_objects_and_right_types_are_kept(decoded, number):
    assert decoded[number] == CASES[number][1]
