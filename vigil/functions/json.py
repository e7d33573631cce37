"""JSON documents held in text columns, read through Spark's Variant type.

``try_parse_json`` turns malformed text into NULL, and ``schema_of_variant``
gives the JSON type of a field, which keeps a number written as text ("600")
apart from a JSON integer (600) - a distinction ``from_json`` with a schema
would blur.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse_object(text: Column) -> Column:
    """The document as a Variant when it parses as a JSON object, else NULL."""
    v = F.try_parse_json(text)
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v)


def field(v: Column, name: str) -> Column:
    """A top-level field as a Variant; NULL when absent."""
    return F.try_variant_get(v, F.lit(f"$.{name}"), "variant")


def json_type(value: Column) -> Column:
    """JSON type name of a Variant value ('STRING', 'BIGINT', 'OBJECT<...>',
    'ARRAY<...>', 'BOOLEAN', ...); NULL for a missing value."""
    return F.schema_of_variant(value)


def is_integer(value: Column) -> Column:
    t = json_type(value)
    return F.coalesce(t.isin(*INTEGER_TYPES) | t.rlike(r"^DECIMAL\(\d+,0\)$"), F.lit(False))


def is_string(value: Column) -> Column:
    return F.coalesce(json_type(value) == "STRING", F.lit(False))


def is_array(value: Column) -> Column:
    return F.coalesce(json_type(value).startswith("ARRAY"), F.lit(False))


def is_object(value: Column) -> Column:
    return F.coalesce(json_type(value).startswith("OBJECT"), F.lit(False))


def string_field(v: Column, name: str) -> Column:
    """A top-level string field, NULL when absent or of another type."""
    f = field(v, name)
    return F.when(is_string(f), F.try_variant_get(f, F.lit("$"), "string"))


def integer_field(v: Column, name: str) -> Column:
    """A top-level JSON integer as a long, NULL when absent or of another type
    (including a number written as text)."""
    f = field(v, name)
    return F.when(is_integer(f), F.try_variant_get(f, F.lit("$"), "bigint"))


def array_field(v: Column, name: str) -> Column:
    """A top-level array as ``array<variant>``, NULL when absent or not an array."""
    f = field(v, name)
    return F.when(is_array(f), F.try_variant_get(f, F.lit("$"), "array<variant>"))


def object_keys(text: Column) -> Column:
    """Top-level keys of a JSON object text, NULL when it is not one."""
    return F.json_object_keys(text)


def int_list_field(v: Column, name: str) -> Column:
    """A top-level array of JSON integers as ``array<int>``; other elements
    become NULL; [] when absent or not an array."""
    items = array_field(v, name)
    ints = F.transform(items, lambda e: F.when(is_integer(e), F.try_variant_get(e, F.lit("$"), "int")))
    return F.coalesce(ints, F.array().cast("array<int>"))
