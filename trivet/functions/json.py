"""JSON checks and encodings as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NO_NULL_DROPPING = {"ignoreNullFields": "false"}


def bytes_as_text(value: Column) -> Column:
    """Binary reinterpreted as a string (no copy, no validation)."""
    return value.cast("string")


def is_json_text(text: Column) -> Column:
    """True when ``text`` is exactly one complete JSON text, white space around allowed.

    The text is parsed twice inside an array, once alone and once followed by
    another element.  Exactly one element the first time and two the second
    means the text neither stops short, nor holds several values, nor closes
    the array early.
    """
    one = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    two = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return F.coalesce((one == 1) & (two == 2), F.lit(False))


def is_json_object_text(text: Column) -> Column:
    """True when ``text`` is one complete JSON object."""
    return is_json_text(text) & F.coalesce(text.rlike(r"^[ \t\r\n]*\{"), F.lit(False))


def is_json_bytes(value: Column) -> Column:
    """True when binary ``value`` is UTF-8 holding exactly one JSON text."""
    s = bytes_as_text(value)
    return F.coalesce(F.is_valid_utf8(s), F.lit(False)) & is_json_text(s)


def is_json_object_bytes(value: Column) -> Column:
    """True when binary ``value`` is UTF-8 holding exactly one JSON object."""
    s = bytes_as_text(value)
    return F.coalesce(F.is_valid_utf8(s), F.lit(False)) & is_json_object_text(s)


def variant_type(v: Column) -> Column:
    """The type name of a variant value (``STRING``, ``BIGINT``, ``OBJECT<...>``...)."""
    return F.schema_of_variant(v)


def json_string_field(doc: Column, name: str) -> Column:
    """A field of a parsed JSON object when it is a string, else null."""
    field = F.try_variant_get(doc, f"$.{name}", "variant")
    return F.when(variant_type(field) == "STRING", F.try_variant_get(field, "$", "string"))


def json_int_field(doc: Column, name: str, kind: str = "int") -> Column:
    """A field when it is a JSON integer that fits ``kind`` (32 bits, or 64 for ``bigint``), else null."""
    field = F.try_variant_get(doc, f"$.{name}", "variant")
    integral = variant_type(field).isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    return F.when(integral, F.try_variant_get(field, "$", kind))


def encode_json(doc: Column) -> Column:
    """Compact JSON of a record, fields in declared order, nulls written as null."""
    return F.to_json(doc, NO_NULL_DROPPING)


# Stands before numbers that are written as text, until their quotes are taken off.
NUMBER_MARK = "number-4b1d0c6e9f27:"


def plain_double(value: Column) -> Column:
    """The shortest decimal text of a double without an exponent, with a digit after the point.

    Numbers of more than 20 digits before the point or 18 after it keep their exponent.
    """
    text = value.cast("string")
    digits = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"(\.[0-9]+?)0+$", "$1")
    return F.when(text.contains("E") & (digits.try_cast("double") == value), digits).otherwise(text)


def _with_plain_numbers(value: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.DoubleType):
        finite = ~F.isnan(value) & (F.abs(value) != float("inf"))
        return F.when(finite, F.concat(F.lit(NUMBER_MARK), plain_double(value))).otherwise(value.cast("string"))
    if isinstance(kind, T.StructType):
        fields = [_with_plain_numbers(value[f.name], f.dataType).alias(f.name) for f in kind.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda item: _with_plain_numbers(item, kind.elementType))
    return value


def encode_record(df: DataFrame, *columns: str) -> Column:
    """Compact JSON of ``columns`` of ``df``, as :func:`encode_json` but with all doubles in plain decimal."""
    fields = [_with_plain_numbers(F.col(c), df.schema[c].dataType).alias(c) for c in columns or df.columns]
    return F.regexp_replace(encode_json(F.struct(*fields)), f'"{NUMBER_MARK}([^"]*)"', "$1")


def content_type_is_json(content_type: Column) -> Column:
    """Media type before any ``;`` parameters, trimmed and lower-cased, is application/json."""
    media = F.lower(F.trim(F.split(content_type, ";").getItem(0)))
    return F.coalesce(media == "application/json", F.lit(False))


def decode_value(value: Column, schema=None) -> Column:
    """Object bytes as UTF-8 text, or with ``schema`` as a typed record parsed from JSON."""
    text = F.when(F.is_valid_utf8(bytes_as_text(value)), bytes_as_text(value))
    return F.from_json(text, schema) if schema is not None else text
