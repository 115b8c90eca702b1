"""Read fields of JSON text lines through Spark's VARIANT type.

``try_parse_json`` parses a line once into a VARIANT (NULL when it is not
JSON); ``schema_of_variant`` then tells each field's JSON kind, which a
fixed-schema ``from_json`` hides (it turns a number into text for a string
field and accepts numeric text for a decimal). Everything stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT = "STRING"
NULL_KIND = "VOID"


def parse_line(line: Column) -> Column:
    """VARIANT of the one JSON value that the line holds, or NULL when it does not parse.

    The parser stops after the first value, so the line is read inside brackets that must close again.
    Both kinds are needed: text that closes one of them early breaks the other. An object that repeats
    a key is refused, as no value is the right one.
    """
    enclosed = F.concat(F.lit('{"in_array":['), line, F.lit('],"in_object":{"value":'), line, F.lit('},"complete":true}'))
    parsed = F.try_parse_json(enclosed)
    return F.try_variant_get(parsed, "$.in_object.value", "variant")


def is_object(v: Column) -> Column:
    """Whether a parsed line is a JSON object (false for arrays, scalars and unparsed lines)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def kind(v: Column, path: str) -> Column:
    """JSON kind of a field: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, OBJECT<...>, ARRAY<...>, VOID; NULL if absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def absent_or_null(k: Column) -> Column:
    """Whether a field kind means the key is missing or holds JSON null."""
    return k.isNull() | (k == F.lit(NULL_KIND))


def is_number_kind(k: Column) -> Column:
    """Whether a field kind is a JSON number."""
    return k.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | k.startswith("DECIMAL")


def get(v: Column, path: str, type_: str) -> Column:
    """A field of the parsed line cast to ``type_``, or NULL when it does not fit."""
    return F.try_variant_get(v, path, type_)


def text_or_number(v: Column, path: str) -> Column:
    """A text field, or a JSON number written as its decimal text."""
    return get(v, path, "string")


# ISO date-time text: date, 'T' or space, time with optional fraction, then Z, an offset or nothing.
ISO_DATETIME_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]{1,9})?)(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?\z"


def iso_to_utc(text: Column) -> Column:
    """ISO date-time text converted to UTC wall-clock time (no zone means UTC); NULL if malformed."""
    date = F.regexp_extract(text, ISO_DATETIME_PATTERN, 1)
    time = F.regexp_extract(text, ISO_DATETIME_PATTERN, 2)
    zone = F.regexp_extract(text, ISO_DATETIME_PATTERN, 3)
    local = F.when(date != F.lit(""), F.concat(date, F.lit("T"), time).try_cast("timestamp_ntz"))
    digits = F.rpad(F.regexp_replace(zone, ":", ""), 5, "0")
    sign = F.when(digits.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    minutes = F.when(
        (zone == F.lit("")) | (zone == F.lit("Z")), F.lit(0)
    ).otherwise(sign * (F.substring(digits, 2, 2).cast("int") * 60 + F.substring(digits, 4, 2).cast("int")))
    return F.timestamp_add("MINUTE", -minutes, local)
