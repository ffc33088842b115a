"""Strict JSON parsing on top of ``from_json``.

Spark's parser ignores anything after the first value and coerces any value in a string field to a
string. Two techniques detect both cases without leaving the JVM or parsing valid input twice:

* The input is parsed as the middle element of an array, between two sentinels containing its hash.
  Only input that is exactly one JSON value yields three elements with both sentinels intact.
* String fields are parsed as variants, which preserve the original JSON type.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    exists,
    explode,
    forall,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from trackspark.schemas import BIGINT, STRING, extend_schema, build_struct

SENTINEL_KEY = "_trackspark_seal"
JSON_OPTIONS = {
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def is_json_value(text: Column) -> Column:
    """Return true if the text is exactly one complete JSON value, of any type."""
    sentinel = xxhash64(text).cast("string")
    wrapped_json = concat(lit("["), concat_ws(",", sentinel, text, sentinel), lit("]"))
    parsed = array(from_json(wrapped_json, "array<string>", JSON_OPTIONS))
    return exists(parsed, lambda items: _is_sentinel_intact(items, sentinel))


def decode_object(text: Column, schema: StructType) -> Column:
    """Parse a JSON object, returning null if it is malformed or does not match ``schema``.

    Missing keys are null and unknown keys are ignored. The result is a single-row generator, which
    stops the optimizer from inlining the parse into every filter and projection that uses a field.
    """
    sentinel = xxhash64(text)
    sentinel_json = concat(
        lit(f'{{"{SENTINEL_KEY}":'), sentinel.cast("string"), lit("}")
    )
    wrapped_json = concat(
        lit('{"items":['), concat_ws(",", sentinel_json, text, sentinel_json), lit("]}")
    )
    item_schema = extend_schema(_strings_as_variants(schema), **{SENTINEL_KEY: BIGINT})
    envelope = from_json(
        wrapped_json,
        build_struct(items=ArrayType(item_schema), corrupt=STRING),
        JSON_OPTIONS,
    )

    def validate_and_unwrap(parsed: Column) -> Column:
        value = get(parsed["items"], 1)
        is_valid = parsed["corrupt"].isNull() & _is_sentinel_intact(
            parsed["items"][SENTINEL_KEY], sentinel
        )
        return when(
            is_valid & _string_types_match(value, schema),
            value.dropFields(SENTINEL_KEY).cast(schema),
        )

    return explode(transform(array(envelope), validate_and_unwrap))


def _is_sentinel_intact(items: Column, sentinel: Column) -> Column:
    is_intact = (
        (size(items) == 3) & (get(items, 0) == sentinel) & (get(items, 2) == sentinel)
    )
    return coalesce(is_intact, lit(False))


def _strings_as_variants(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return build_struct(
            **{field.name: _strings_as_variants(field.dataType) for field in data_type}
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_strings_as_variants(data_type.elementType))
    return VariantType() if data_type == STRING else data_type


def _string_types_match(value: Column, data_type: DataType) -> Column:
    """Return true if every value that ``data_type`` declares as a string is a string or null."""
    if isinstance(data_type, StructType):
        checks = [
            _string_types_match(value[field.name], field.dataType)
            for field in data_type
            if _strings_as_variants(field.dataType) != field.dataType
        ]
        return reduce(operator.and_, checks, lit(True))
    if isinstance(data_type, ArrayType):
        return value.isNull() | forall(
            value, lambda item: _string_types_match(item, data_type.elementType)
        )
    return value.isNull() | schema_of_variant(value).isin("STRING", "VOID")
