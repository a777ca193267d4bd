"""Strict reading of JSON documents by key.

Bodies are parsed once to VARIANT with ``try_parse_json`` (bad JSON gives null), into
a column of their own so the parse is not repeated per use; a value's JSON type is
read with ``schema_of_variant``, so a quoted "12", 12.0, true or a nested key are
told apart from a plain integer without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMERIC_PREFIXES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")


def with_parsed(df: DataFrame, body: str, doc: str) -> DataFrame:
    """Adds column ``doc``: ``body`` parsed to VARIANT, null when it is not JSON."""
    return df.withColumn(doc, F.try_parse_json(F.col(body)))


def is_object(doc: Column) -> Column:
    return F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))


def is_object_or_array(doc: Column) -> Column:
    kind = F.schema_of_variant(doc)
    return F.coalesce(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(False))


def field(doc: Column, key: str) -> Column:
    """The top-level ``key`` of an object, as VARIANT; null for non-objects."""
    return F.when(is_object(doc), F.try_variant_get(doc, f"$.{key}", "variant"))


def integer_field(doc: Column, key: str) -> Column:
    """Top-level JSON integer within bigint; null for any other JSON type."""
    value = field(doc, key)
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint"))


def number_field(doc: Column, key: str, dtype: str) -> Column:
    """Top-level JSON number cast to ``dtype`` (rounding half up); else null."""
    value = field(doc, key)
    kind = F.schema_of_variant(value)
    is_number = F.lit(False)
    for prefix in NUMERIC_PREFIXES:
        is_number = is_number | kind.startswith(prefix)
    return F.when(F.coalesce(is_number, F.lit(False)), F.try_variant_get(value, "$", dtype))


def string_field(doc: Column, key: str) -> Column:
    """Top-level JSON string of an object; null otherwise."""
    value = field(doc, key)
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
