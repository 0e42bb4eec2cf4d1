"""Message serialization and parsing. The key is the order id and the value is a JSON object, both UTF-8."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from tillstream.schemas import EVENT_FIELDS, build_schema

_READ_OPTIONS = {
    "timeZone": "UTC",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "ignoreNullFields": "false",
}

# Bounds of a SQL timestamp (years 1 to 9999), in epoch seconds.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799

# The JSON reader rejects unquoted numbers with more characters than this. Apply the same limit to quoted ones.
_MAX_NUMBER_LENGTH = 1000


def parse_payload(payload: Column | str, columns: Mapping[str, DataType]) -> Column:
    """Parse top-level fields into a struct. An invalid value nulls its field; a malformed payload nulls all fields."""
    return F.from_json(payload, build_schema(columns, nullable=columns), _READ_OPTIONS)


def amount(field: str, kind: DecimalType, payload: Column) -> Column:
    """Convert the string column ``field``, parsed from the JSON ``payload``, to a decimal rounded to cents.

    Rounding ``1e99999999`` as a decimal takes many minutes, so the magnitude is first checked as a
    double. Unquoted numbers have also been parsed as doubles before conversion to string. That only affects
    rounding near a half cent, so the original digits are extracted from the payload only in that case.
    """
    parsed = F.col(field)
    as_double = parsed.try_cast("double")
    magnitude = F.abs(as_double)
    raw_number = F.regexp_extract(
        payload, rf'"{field}"\s*+:\s*+(-?[0-9][0-9.eE+-]{{0,{_MAX_NUMBER_LENGTH}}})', 1
    )
    needs_raw_number = (F.abs(magnitude * 100 % 1 - 0.5) < 0.05) & (
        raw_number.try_cast("double") == as_double
    )
    rounded = (
        F.when(magnitude < 0.004, F.lit("0"))
        .when(needs_raw_number, raw_number)
        .otherwise(parsed)
        .try_cast(kind)
    )
    # Fast path: nearly all amounts have at most two decimal places, which rules out both problems.
    can_cast_directly = F.length(parsed) - F.instr(parsed, ".") <= 2
    as_decimal = F.when(can_cast_directly, parsed.try_cast(kind)).when(
        magnitude < 10.0**kind.precision, rounded
    )
    return F.when(F.octet_length(parsed) <= _MAX_NUMBER_LENGTH, as_decimal)


def checked_event_time(parsed: Column, payload: Column) -> Column:
    """Return the parsed event time, or null if the producer's value overflows a timestamp.

    Integers are read as epoch seconds, so epoch milliseconds parse as tens of thousands of years in the
    future, and epoch microseconds overflow to an arbitrary year. An overflowed value is still a multiple
    of 64 microseconds, so only those timestamps need to be checked against the payload.
    """
    has_too_many_digits = F.get_json_object(payload, "$.event_time").rlike(
        "^-?[0-9]{13}"
    )
    overflowed = (F.unix_micros(parsed) % 64 == 0) & has_too_many_digits
    return F.when(overflowed, None).when(
        F.unix_seconds(parsed).between(_FIRST_SECOND, _LAST_SECOND), parsed
    )


def may_contain(payload: Column, word: str) -> Column:
    """Return false only if no JSON string in ``payload`` can equal ``word``. This prefilter is much cheaper than parsing.

    An alphabetic word either appears literally or has at least one letter encoded as a Unicode escape.
    """
    if not (word.isascii() and word.isalpha()):
        return F.lit(True)
    condition = payload.contains(word)
    for escape_prefix in sorted({f"\\u00{ord(letter) >> 4}" for letter in word}):
        condition |= payload.contains(escape_prefix)
    return condition


def top_level_keys(payload: Column) -> Column:
    """Return the keys of a JSON object, or null for any other payload."""
    return F.map_keys(F.from_json(payload, "map<string,string>", _READ_OPTIONS))


def top_level_values(payload: Column) -> Column:
    """Parse a JSON object into a map from key to variant. Returns null for any other payload."""
    return F.from_json(payload, "map<string,variant>", _READ_OPTIONS)


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    variant_type = F.schema_of_variant(value)
    return (
        F.when(variant_type == "STRING", "string")
        .when(variant_type.isNull() | (variant_type == "VOID"), "null")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def unwrap_payload(payload: Column) -> Column:
    """Extract the object from a single-element JSON array or the content of a JSON string. Other payloads are unchanged."""
    inner_object = F.regexp_extract(payload, r"(?s)^\s*\[\s*(\{.*\})\s*\]\s*$", 1)
    return (
        F.when(payload.rlike(r'^\s*"'), F.get_json_object(payload, "$"))
        .when(F.json_array_length(payload) == 1, inner_object)
        .otherwise(payload)
    )


def decode_key(key: Column) -> Column:
    """Decode a message key to a string. Returns null if it is empty or not valid UTF-8."""
    return F.nullif(F.try_validate_utf8(key.cast("string")), F.lit(""))


def encode_event_key() -> Column:
    return F.col("order_id").cast("string").cast("binary")


def encode_event_value() -> Column:
    """Serialize the ten event fields as JSON, preserving nulls and microsecond precision."""
    return F.to_json(F.struct(*EVENT_FIELDS), _WRITE_OPTIONS).cast("binary")
