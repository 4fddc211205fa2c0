"""Column expressions for wire records: JSON decode and encode, and time formats.

A wire record is the JSON object the poller sends for each new comment::

    {"content", "video_id", "video_title", "author", "created_at", "channel", "comment_id"}

All fields are strings; ``created_at`` is ``yyyy-MM-dd HH:mm:ss`` in UTC and
``comment_id`` is optional.  Keys are matched exactly (case-sensitive),
unknown keys are ignored, a missing key gives NULL, and a number or object in a
field gives its JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commentpulse.schemas import WIRE_FIELDS, WIRE_RECORD

WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_WIRE_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# Strict JSON: no single quotes, no NaN or Infinity, no control characters.
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt",
                "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
                "allowUnquotedControlChars": "false"}

_WIRE_WITH_CORRUPT = T.StructType(WIRE_RECORD.fields + [T.StructField("_corrupt", T.StringType())])
_WRAPPED_WIRE = T.StructType([T.StructField("v", WIRE_RECORD), T.StructField("_corrupt", T.StringType())])

# Faults, in the order they are tested; the first that applies is the fault.
FAULTS = ("null", "empty", "not_json", "not_object", "no_content", "bad_time")
UNDECODABLE = FAULTS[:4]


def payload_text(value: Column) -> Column:
    """Message bytes as UTF-8 text (invalid bytes become U+FFFD)."""
    return F.make_valid_utf8(value.cast("string"))


def is_text(value: Column) -> Column:
    """True when the bytes are valid UTF-8."""
    return F.is_valid_utf8(value.cast("string"))


def is_json(text: Column) -> Column:
    """True when ``text`` is exactly one valid JSON value (nothing after it)."""
    # Text after a value can only fit one of two wrappings, so both must parse.
    alone = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")),
                        "v string, _corrupt string", JSON_OPTIONS)
    return text.isNotNull() & alone["_corrupt"].isNull() & _fits_list(text)


def _fits_list(text: Column) -> Column:
    listed = F.from_json(F.concat(F.lit('{"v":['), text, F.lit("]}")),
                         "v array<string>, _corrupt string", JSON_OPTIONS)
    return listed["_corrupt"].isNull()


def decode_record(text: Column) -> Column:
    """Parse a wire record with the fixed schema (plus a ``_corrupt`` field)."""
    return F.from_json(text, _WIRE_WITH_CORRUPT, JSON_OPTIONS)


def is_object(text: Column, record: Column) -> Column:
    """True when ``text`` is a valid JSON object."""
    return (is_json(text) & record.isNotNull() & record["_corrupt"].isNull()
            & text.rlike(r"^[ \t\r\n]*\{"))


def wrapped_record(text: Column) -> Column:
    """Parse a wire record as the field ``v`` of an object, for :func:`is_wrapped_object`."""
    return F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), _WRAPPED_WIRE, JSON_OPTIONS)


def is_wrapped_object(text: Column, wrapped: Column) -> Column:
    """:func:`is_object`, from the one parse of :func:`wrapped_record`.

    Text after the object starts with a comma or a brace if it fits the wrapping, so only
    texts with such a place are parsed again.
    """
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{") & wrapped["_corrupt"].isNull() & wrapped["v"].isNotNull()
                      & (~text.rlike(r"\}[ \t\r\n]*[,}]") | _fits_list(text)), F.lit(False))


def parse_wire_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as a UTC instant; NULL for any other form or an impossible date."""
    return F.when(text.rlike(_WIRE_TIME_SHAPE),
                  F.try_to_timestamp(text, F.lit(WIRE_TIME_FORMAT)))


def fault(value: Column, text: Column, record: Column) -> Column:
    """The first fault of a message, or 'ok'."""
    keys = F.json_object_keys(text)
    return (F.when(value.isNull(), "null")
            .when(F.length(value) == 0, "empty")
            .when(~is_text(value) | ~is_json(text), "not_json")
            .when(~is_object(text, record), "not_object")
            .when(~F.coalesce(F.array_contains(keys, "content"), F.lit(False)), "no_content")
            .when(parse_wire_time(record["created_at"]).isNull(), "bad_time")
            .otherwise("ok"))


def encode_record(fields: list[str] | None = None, extra: dict[str, Column] | None = None,
                  keep_nulls: bool = True) -> Column:
    """JSON text of a record, keeping NULL fields as ``null`` by default.

    ``fields`` are columns copied under their own names; ``extra`` adds
    envelope fields such as ``@version``.
    """
    cols = [F.col(c) for c in (fields or WIRE_FIELDS)]
    cols += [c.alias(name) for name, c in (extra or {}).items()]
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false" if keep_nulls else "true"})


def epoch_text(seconds: Column) -> Column:
    """Epoch seconds as ``yyyy-MM-dd HH:mm:ss`` UTC text, the fraction dropped."""
    return F.date_format(F.timestamp_seconds(F.floor(seconds)), WIRE_TIME_FORMAT)


def epoch_timestamp(seconds: Column) -> Column:
    """Epoch seconds (with a fraction) as a timestamp, to the microsecond."""
    return F.timestamp_seconds(seconds)
