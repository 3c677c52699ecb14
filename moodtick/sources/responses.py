"""Landed API responses: forum search listings and contract quotes.

Collectors land every HTTP response as a row (request keys, status, body,
fetch time).  Parsing is a pure projection with declared
types: failed requests, error pages and truncated JSON yield no rows and
raise no error, and a field of the wrong JSON type reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtick import schemas
from moodtick.functions.values import is_json_object, is_number_or_missing, json_field
from moodtick.functions.values import number_or_zero, sole_json_value
from moodtick.operators.joins import spread_for_cpu

LISTING_COLUMNS = ["response_id", "position", "subreddit", "keyword", "fetched_at", "post_id",
                   "title", "selftext", "score", "created_utc"]

# Column -> member of a listed post and its type.
LISTED_FIELDS = {"post_id": ("id", "string"), "title": ("title", "string"),
                 "selftext": ("selftext", "string"), "score": ("score", "long"),
                 "created_utc": ("created_utc", "double")}


def listing_children(body: Column) -> Column:
    """The ``data.children`` array of a listing body, its elements of any type;
    NULL unless the body is one JSON object whose ``data.children`` is an array."""
    return F.try_variant_get(sole_json_value(body), "$.data.children", "array<variant>")


def is_listing(status: Column, body: Column) -> Column:
    """A usable search response: HTTP 200 and a listing body."""
    return F.coalesce((status == 200) & listing_children(body).isNotNull(), F.lit(False))


def parse_post_listings(responses: DataFrame) -> DataFrame:
    """One row per listed post, with its array position and the request's
    subreddit, keyword and fetch time.  Parsing runs map-side."""
    parsed = (spread_for_cpu(responses)
              .filter(F.col("status") == 200)
              .select("response_id", "subreddit", "keyword", "fetched_at",
                      listing_children(F.col("body")).alias("_children"))
              .filter(F.col("_children").isNotNull()))
    return parsed.select(
        "response_id", "subreddit", "keyword", "fetched_at",
        F.posexplode("_children").alias("position", "_child")).select(
        "response_id", "position", "subreddit", "keyword", "fetched_at",
        *[json_field(F.col("_child"), f"$.data.{member}", dtype).alias(name)
          for name, (member, dtype) in LISTED_FIELDS.items()])


def quote_member(body: Column) -> Column:
    """The ``market`` member of a quote body as JSON text: ``{}`` when absent,
    NULL when the body is not an object or the member is null or not an object."""
    has_market = F.array_contains(F.json_object_keys(body), "market")
    raw = F.get_json_object(body, "$.market")
    return (F.when(~is_json_object(body), F.lit(None).cast("string"))
            .when(~has_market, F.lit("{}"))
            .when(is_json_object(raw), raw))


def parse_market_quotes(responses: DataFrame) -> DataFrame:
    """Quote responses with the ``market`` object decoded.

    Adds ``quote_ok`` (a quote row can be made) and the parsed price fields;
    numbers are read from strings, so ``"0.31"`` and ``0.31`` both give 0.31
    and a missing, null or empty value gives 0.0.
    """
    parsed = (responses.withColumn("_quote_json", quote_member(F.col("body")))
              .withColumn("_quote", F.from_json(F.col("_quote_json"), schemas.QUOTE_MARKET)))
    fields = {"yes_bid": "yes_bid_dollars", "yes_ask": "yes_ask_dollars", "volume": "volume_fp"}
    readable = F.lit(True)
    for raw in fields.values():
        readable = readable & is_number_or_missing(F.col(f"_quote.{raw}"))
    return parsed.select(
        "*",
        (F.col("_quote_json").isNotNull() & readable).alias("quote_ok"),
        F.coalesce(F.col("_quote.title"), F.lit("")).alias("market_title"),
        *[number_or_zero(F.col(f"_quote.{raw}")).alias(name) for name, raw in fields.items()],
    ).drop("_quote", "_quote_json")
