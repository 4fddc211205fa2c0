"""Recover comments from messages that strict decoding rejects or stores with gaps.

A message is read more leniently in four ways:

* an array of exactly one object counts as that object;
* text cut off after ``{`` counts up to the last comma where closing it gives a valid object;
* a missing key takes the value of the only key that equals it but for case;
* ``created_at`` may also be ISO 8601 with ``T`` and an offset or ``Z``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentpulse.functions import records
from commentpulse.operators.messages import classify, label_rows
from commentpulse.schemas import SCORED_COLUMNS, WIRE_FIELDS

_ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})$"
PLACE = ["msg_partition", "msg_offset"]


def _is_object(text: Column) -> Column:
    return F.coalesce(records.is_object(text, records.decode_record(text)), F.lit(False))


def whole_object(text: Column) -> Column:
    """The JSON object that ``text`` holds in a list of its own, or before it was cut off; else NULL."""
    inner = F.regexp_extract(text, r"(?s)^\s*\[(.*)\]\s*$", 1)
    parts = F.split(text, ",")
    closed = lambda n: F.concat(F.array_join(F.slice(parts, 1, n), ","), F.lit("}"))
    ends = F.when(F.size(parts) > 1, F.filter(F.sequence(F.lit(1), F.size(parts) - 1), lambda n: _is_object(closed(n))))
    return (F.when(_is_object(inner), inner)
            .when(text.startswith("{") & ~records.is_json(text) & (F.size(ends) > 0), closed(F.array_max(ends))))


def _field(name: str) -> Column:
    """A field of the object ``_json``, also under a key of other case if there is one such key."""
    keys = F.json_object_keys("_json")
    alike = F.filter(keys, lambda k: F.lower(k) == name)
    other = F.from_json("_json", "map<string,string>", records.JSON_OPTIONS)[F.get(alike, F.lit(0))]
    return F.when(F.array_contains(keys, name), records.decode_record(F.col("_json"))[name]).when(F.size(alike) == 1, other)


def lenient_time(text: Column) -> Column:
    """A wire time, or an ISO 8601 time with an offset, as a UTC instant in whole seconds."""
    iso = F.when(text.rlike(_ISO_TIME), F.try_to_timestamp(F.regexp_replace(text, r"([+-]\d{2})(\d{2})$", "$1:$2")))
    return F.coalesce(records.parse_wire_time(text), F.date_trunc("second", iso))


def repaired_messages(messages: DataFrame, lexicon_entries) -> DataFrame:
    """Labelled rows of the messages that gain a content or a time by lenient reading.

    Messages that strict decoding reads in full are set aside first, so the costly steps run
    on faulty ones only.  Bytes that are not UTF-8 are not repaired.
    """
    content = F.when(F.col("_decodable"), F.col("_rec.content"))
    created = F.when(F.col("_decodable"), records.parse_wire_time(F.col("_rec.created_at")))
    faulty = (classify(messages).withColumn("_content", content).withColumn("_created", created)
              .where((F.col("_content").isNull() | F.col("_created").isNull()) & records.is_text(F.col("value"))))
    found = (faulty.withColumn("_json", F.when(F.col("_decodable"), F.col("_text")).otherwise(whole_object(F.col("_text"))))
             .where("_json is not null")
             .select(F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"), "_content", "_created",
                     *[_field(name).alias(name) for name in WIRE_FIELDS])
             .withColumn("created_at", lenient_time(F.col("created_at"))).withColumn("created_date", F.to_date("created_at")))
    gained = found.where("(content is not null and _content is null) or (created_at is not null and _created is null)")
    return label_rows(gained.drop("_content", "_created"), lexicon_entries)


def with_repairs(stored: DataFrame, repaired: DataFrame) -> DataFrame:
    """Stored messages with the repaired ones in place of their rows with gaps."""
    return stored.join(repaired.select(*PLACE), PLACE, "left_anti").select(*SCORED_COLUMNS).unionByName(repaired)
