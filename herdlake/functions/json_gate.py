"""Strict JSON checks for topic messages and landed lines, as Column expressions.

A text is accepted as a record when it is exactly one JSON object written
with double quotes and nothing after it. Bare ``NaN`` is allowed and means
the IEEE value; other non-finite numbers are not JSON. A repeated key keeps its last value. Spark's
JSON reader alone is more lenient than that (it ignores trailing text), so
three cheap checks are combined:

* ``from_json`` to ``map<string,string>`` with single quotes disabled: null
  unless the text starts with a well-formed JSON object;
* ``json_array_length('[' || text || ']') = 1`` on the text with bare
  ``NaN`` swapped for ``null`` (plus a ``{"v": text}`` parse for
  texts containing ``]``): exactly one value, nothing after;
* the key set of the parsed map, for required-key tests (a missing key is not
  the same as a null value).

Everything stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herdlake.schema import IDENTITY_KEYS, READING_JSON_SCHEMA, REQUIRED_LINE_KEYS

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNonNumericNumbers": "true",
    "allowNumericLeadingZeros": "false",
    "mode": "PERMISSIVE",
}

# Types of a JSON value that each column type takes, as Spark names them.
JSON_TYPES = {
    T.LongType(): "^BIGINT$",
    T.DoubleType(): "^(BIGINT|DOUBLE|DECIMAL.*)$",
    T.StringType(): "^STRING$",
    T.BooleanType(): "^BOOLEAN$",
}

# Reasons a topic message is turned away, one per failed check.
REASON_NULL = "null_value"
REASON_EMPTY = "empty_value"
REASON_UTF8 = "invalid_utf8"
REASON_JSON = "invalid_json"
REASON_NOT_OBJECT = "not_an_object"
REASON_TRAILING = "trailing_text"
REASON_NO_TEMPERATURE = "fahrenheit_without_temperature"

# Reason for landed lines that are not one JSON object (blank, cut off, null, 5 ...).
LINE_INVALID_JSON = "invalid_json"

_NAN = r"\bNaN\b"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value) -> Column:
    """Binary to string, null when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(_col(value).cast("string"))


def object_map(text) -> Column:
    """The text's top-level object as ``map<string,string>``; null unless it opens with one."""
    return F.from_json(_col(text), "map<string,string>", STRICT_JSON_OPTIONS)


def single_value(text) -> Column:
    """True when the text holds exactly one JSON value and nothing after it.

    Spark's JSON reader stops after the first complete value, so each wrapper
    alone can be closed early by crafted trailing text: ``[text]`` by text
    that goes on with ``]``, ``{"v": text}`` by text that goes on with ``}``.
    No trailing text can close both, so texts containing ``]`` must pass the
    second wrapper as well; other texts need only the first.
    """
    t = _col(text)
    neutral = F.when(t.contains("NaN"), F.regexp_replace(t, _NAN, "null")).otherwise(t)
    in_array = F.json_array_length(F.concat(F.lit("["), neutral, F.lit("]"))) == 1
    in_object = F.from_json(F.concat(F.lit('{"v":'), neutral, F.lit("}")), "map<string,string>", STRICT_JSON_OPTIONS).isNotNull()
    checked = F.when(neutral.contains("]"), in_array & in_object).otherwise(in_array)
    return F.coalesce(checked, F.lit(False))


def typed_reading(text) -> Column:
    """The reading's fields typed by JSON type; a missing key or a value of another type gives null."""
    fields = READING_JSON_SCHEMA.fields
    raw = F.from_json(_col(text), ", ".join(f"`{f.name}` variant" for f in fields), STRICT_JSON_OPTIONS)

    def typed(record: Column, field: T.StructField) -> Column:
        kind = F.schema_of_variant(record[field.name])
        value = F.try_variant_get(record[field.name], "$", field.dataType.simpleString())
        return F.when(kind.rlike(JSON_TYPES[field.dataType]), value).alias(field.name)

    # The array binds the parsed record, so that it is parsed once for all fields.
    return F.transform(F.array(raw), lambda record: F.struct(*[typed(record, f) for f in fields]))[0]


def is_json_object(text) -> Column:
    """True when the text is exactly one strict JSON object."""
    return object_map(text).isNotNull() & single_value(text)


def message_reason(value, obj: Column, reading: Column) -> Column:
    """Why a topic message is rejected, or null when it is accepted.

    ``obj`` is :func:`object_map` and ``reading`` :func:`typed_reading` of the
    decoded text; checks run in order and the first failure names the reason.
    """
    raw = _col(value)
    text = decode_utf8(raw)
    first_char = F.substring(F.ltrim(text), 1, 1)
    return (
        F.when(raw.isNull(), F.lit(REASON_NULL))
        .when(F.length(raw) == 0, F.lit(REASON_EMPTY))
        .when(text.isNull(), F.lit(REASON_UTF8))
        .when(obj.isNull() & (first_char != "{") & single_value(text), F.lit(REASON_NOT_OBJECT))
        .when(obj.isNull(), F.lit(REASON_JSON))
        .when(~single_value(text), F.lit(REASON_TRAILING))
        .when(~F.map_contains_key(obj, IDENTITY_KEYS[0]), F.lit("missing:" + IDENTITY_KEYS[0]))
        .when(~F.map_contains_key(obj, IDENTITY_KEYS[1]), F.lit("missing:" + IDENTITY_KEYS[1]))
        .when(
            F.coalesce(reading["temperature_unit"] == "F", F.lit(False)) & reading["temperature"].isNull(),
            F.lit(REASON_NO_TEMPERATURE),
        )
    )


def missing_required(obj: Column, keys=None) -> Column:
    """Required line keys absent from the object, in list order."""
    keys = keys or REQUIRED_LINE_KEYS
    return F.array_except(F.array(*[F.lit(k) for k in keys]), F.map_keys(obj))


def line_verdict(line) -> Column:
    """``struct(valid, reason, missing_keys)`` for one landed NDJSON line."""
    text = _col(line)
    obj = object_map(text)
    good_object = obj.isNotNull() & single_value(text)
    missing = missing_required(obj)
    reason = (
        F.when(~F.coalesce(good_object, F.lit(False)), F.lit(LINE_INVALID_JSON))
        .when(F.size(missing) > 0, F.concat(F.lit("missing:"), F.element_at(missing, 1)))
    )
    missing_count = F.when(F.coalesce(good_object, F.lit(False)), F.size(missing)).otherwise(F.lit(0))
    return F.struct(
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        missing_count.cast("int").alias("missing_keys"),
    )
