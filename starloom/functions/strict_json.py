"""Strict parsing and type checking of JSON Lines using Spark's built-in JSON functions.

By default, Spark ignores anything after the first value on a line, accepts single quotes and NaN, tolerates some
syntax errors, and coerces numbers to strings for string fields. These expressions detect such malformed lines and
mistyped fields.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode_outer,
    expr,
    from_json,
    lit,
    map_from_arrays,
    regexp_replace,
    schema_of_variant,
    substring,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"

# Maps the first three letters of a variant's SQL type to its JSON type.
_JSON_TYPE_BY_PREFIX = {
    "BOO": "boolean",
    "BIG": "integer",
    "DEC": "float",
    "DOU": "float",
    "STR": "string",
    "ARR": "array",
    "OBJ": "object",
}


def with_parsed_record(lines: DataFrame, data_type: str) -> DataFrame:
    """Parse ``line`` into ``record``, a struct or map of ``data_type``; null unless it is exactly one such object.

    Each line is wrapped in a JSON envelope that ends with the line's hash. The parser only reaches the hash if all
    preceding content is valid, so a single parse detects both truncated lines and trailing content.

    JSON allows duplicate keys. Spark only supports them through a session-level config, which this function enables.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    digest = xxhash64("line")
    envelope = concat(
        lit('{"values":['), "line", lit('],"digest":'), digest.cast("string"), lit("}")
    )
    parsed = from_json(
        envelope,
        f"struct<values:array<{data_type}>,digest:bigint,error:string>",
        _STRICT_JSON_OPTIONS,
    )
    is_well_formed = expr("_parsed.error IS NULL AND size(_parsed.values) = 1") & (
        col("_parsed.digest") == digest
    )
    # The generator blocks predicate pushdown, so each line is parsed once regardless of how the record is used later.
    parsed_lines = lines.withColumn("_parsed", explode_outer(array(parsed)))
    return parsed_lines.withColumn(
        "record", when(is_well_formed, col("_parsed.values")[0])
    ).drop("_parsed")


def quote_numbers(line: Column | str, keys: Sequence[str]) -> Column:
    """Quote the numeric values of ``keys`` in ``line``, so Spark does not reformat them when read as strings."""
    key_patterns = [
        "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in key) for key in keys
    ]
    return regexp_replace(
        line,
        rf'("(?:{"|".join(key_patterns)})"\s*:\s*)({_NUMBER_PATTERN})(?=\s*[,}}])',
        '$1"$2"',
    )


def json_type_of(value: Column) -> Column:
    """Return a variant's JSON type: 'null', 'boolean', 'integer' (64-bit), 'float', 'string', 'array' or 'object'."""
    type_map = map_from_arrays(
        lit(list(_JSON_TYPE_BY_PREFIX)), lit(list(_JSON_TYPE_BY_PREFIX.values()))
    )
    return coalesce(type_map[_variant_type_prefix(value)], lit("null"))


def as_string(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string, otherwise return null."""
    return _cast_if_type(value, {"string"}, "string")


def as_number(value: Column) -> Column:
    """Cast a variant to double if it is any JSON number, otherwise return null."""
    return _cast_if_type(value, {"integer", "float"}, "double")


def as_integer(value: Column) -> Column:
    """Cast a variant to bigint if it is a 64-bit integer with no decimal point or exponent, otherwise return null."""
    return _cast_if_type(value, {"integer"}, "bigint")


def _variant_type_prefix(value: Column) -> Column:
    return substring(schema_of_variant(value), 1, 3)


def _cast_if_type(value: Column, json_types: set[str], data_type: str) -> Column:
    allowed_prefixes = [
        prefix
        for prefix, json_type in _JSON_TYPE_BY_PREFIX.items()
        if json_type in json_types
    ]
    return when(
        _variant_type_prefix(value).isin(allowed_prefixes), value.try_cast(data_type)
    )
