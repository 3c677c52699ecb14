"""Scalar columns for prices, labels, statistics and message codecs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A contract ticker is ``<event>-T<n>``; n is the outcome the contract pays on.
CONTRACT_SUFFIX = r"-T([0-9]+)$"

# Labels are the sign of the score with a dead band: exactly +-0.05 is neutral.
LABEL_BAND = 0.05
LABELS = ("positive", "negative", "neutral")

_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def contract_outcome(ticker: Column) -> Column:
    """The integer outcome after a final ``-T`` in a ticker; NULL when absent."""
    return F.regexp_extract(ticker, CONTRACT_SUFFIX, 1).try_cast("long")


def contract_event(ticker: Column) -> Column:
    """The event ticker a contract belongs to; NULL when the ticker has no suffix."""
    return F.when(ticker.rlike(CONTRACT_SUFFIX),
                  F.regexp_replace(ticker, CONTRACT_SUFFIX, ""))


def number_or_zero(raw: Column) -> Column:
    """A quote number: missing, null or '' gives 0.0, a decimal gives its value.

    Anything else yields NULL, which callers treat as an unparseable quote.
    """
    return (F.when(raw.isNull() | (raw == ""), F.lit(0.0))
            .when(raw.rlike(_DECIMAL), F.trim(raw).try_cast("double")))


def is_number_or_missing(raw: Column) -> Column:
    """True when :func:`number_or_zero` can read ``raw``."""
    return raw.isNull() | (raw == "") | raw.rlike(_DECIMAL)


def sentiment_label(score: Column, band: float = LABEL_BAND) -> Column:
    """'positive' above the band, 'negative' below minus the band, else 'neutral'."""
    return (F.when(score > band, F.lit("positive"))
            .when(score < -band, F.lit("negative"))
            .otherwise(F.lit("neutral")))


def abs_z_score(x: Column, mean: Column, stddev: Column) -> Column:
    """|x - mean| / stddev; NULL when the deviation is 0 or NULL."""
    return F.try_divide(F.abs(x - mean), stddev)


def z_score(x: Column, mean: Column, stddev: Column) -> Column:
    """Signed (x - mean) / stddev; NULL when the deviation is 0 or NULL."""
    return F.try_divide(x - mean, stddev)


def computed_once(value: Column, body) -> Column:
    """``body`` of a value that is computed a single time however often ``body`` uses it.

    Catalyst does not share common subexpressions inside lambda functions; a lambda
    variable holds its value.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def sole_json_value(text: Column) -> Column:
    """The parsed JSON value of a string that holds exactly one; NULL otherwise.

    Parsing it as the only element of an array rejects text after the value.
    """
    return computed_once(
        F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))),
        lambda all_: F.when(F.try_variant_get(all_, "$[1]", "variant").isNull(),
                            F.try_variant_get(all_, "$[0]", "variant")))


# How a parsed number or string names its type.
_JSON_TYPES = {"string": "STRING", "long": "BIGINT", "double": r"BIGINT|DOUBLE|DECIMAL.*"}


def json_field(value: Column, path: str, dtype: str) -> Column:
    """A member of a parsed JSON value; NULL when absent or of another JSON type."""
    kind = F.schema_of_variant(F.try_variant_get(value, path, "variant"))
    return F.when(kind.rlike(f"^({_JSON_TYPES[dtype]})$"), F.try_variant_get(value, path, dtype))


def _is_object(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when the whole string is one JSON object (NULL input gives False)."""
    return _is_object(sole_json_value(text))


def encode_message(*cols: Column | str) -> Column:
    """A record as UTF-8 JSON bytes, with NULL fields written out."""
    return F.encode(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), "UTF-8")


def decode_message(value: Column, schema: T.StructType, float32: bool = False,
                   flag: str | None = None) -> Column:
    """UTF-8 JSON bytes to a struct, permissively; each value is parsed once.

    A field that is absent or of another JSON type is NULL; a value that is not
    a JSON object gives a struct of NULLs.  ``float32=True`` narrows DOUBLE
    fields to single precision first, which moves epochs by up to a minute.
    ``flag`` names an extra first field: whether the value is a JSON object.
    """

    def decode(parsed: Column) -> Column:
        fields = [_is_object(parsed).alias(flag)] if flag else []
        for field in schema.fields:
            kind = {"bigint": "long"}.get(field.dataType.simpleString(), field.dataType.simpleString())
            col = json_field(parsed, f"$.{field.name}", kind)
            if float32 and isinstance(field.dataType, T.DoubleType):
                col = col.cast("float").cast("double")
            fields.append(col.alias(field.name))
        return F.struct(*fields)

    return computed_once(sole_json_value(value.cast("string")), decode)
