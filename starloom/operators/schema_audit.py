"""Audit raw JSON lines for mixed types and key collisions that would break schema inference."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_remove,
    arrays_zip,
    col,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    map_keys,
    nullif,
    posexplode,
    regexp_replace,
    reverse,
    size,
    sort_array,
    transform,
    translate,
    when,
)

from starloom.functions.strict_json import json_type_of, with_parsed_record
from starloom.operators.sides import count_by
from starloom.operators.skew import lookup
from starloom.sources.scratch import materialize

# Matches numeric values with more than 18 integer digits. Variant parsing would classify such integers as floats.
_LONG_NUMBER_PATTERN = r'("\s*:\s*-?[1-9])\d{18,}'


def count_field_types(lines: DataFrame) -> DataFrame:
    """Count lines per top-level ``field`` and JSON type (``kind``), and report each field's ``inferred`` type."""
    normalized = lines.select(
        regexp_replace("line", _LONG_NUMBER_PATTERN, "$1").alias("line")
    )
    records = with_parsed_record(normalized, "map<string,variant>")
    entries = records.select(
        "record", posexplode("record").alias("at", "field", "value")
    )
    # If a line has duplicate keys, keep the last occurrence.
    is_last = array_position(reverse(map_keys("record")), col("field")) == size(
        "record"
    ) - col("at")
    field_types = entries.filter(is_last).select(
        "field", json_type_of(col("value")).alias("kind")
    )
    counts = field_types.groupBy("field", "kind").agg(count("*").alias("n_lines"))

    json_types = sort_array(
        collect_set(nullif("kind", lit("null"))).over(Window.partitionBy("field"))
    )
    inferred_type = (
        when(size("kinds") == 1, col("kinds")[0])
        .when(col("kinds") == lit(["float", "integer"]), "float")
        .otherwise("string")
    )
    return counts.withColumn("kinds", json_types).select(
        "field", "kind", "n_lines", inferred_type.alias("inferred")
    )


def find_key_collisions(lines: DataFrame, field: str = "details") -> DataFrame:
    """Find keys of the nested object ``field`` that differ only in ASCII case.

    ``n_lines`` counts the lines containing each ``spelling``; ``n_lines_clashing`` counts those that also contain
    another case variant of the same key.
    """

    def ascii_lower(key: Column) -> Column:
        return translate(key, string.ascii_uppercase, string.ascii_lowercase)

    raw_keys = array_distinct(map_keys(col("record")[field]))
    keys = with_parsed_record(lines, f"struct<`{field}`:map<string,string>>").select(
        raw_keys.alias("spellings"),
        transform(raw_keys, ascii_lower).alias("folded_keys"),
    )
    exploded_keys = keys.select(
        "folded_keys",
        inline(arrays_zip("spellings", "folded_keys")).alias("spelling", "folded_key"),
    )
    has_collision = (
        size("folded_keys") - size(array_remove("folded_keys", col("folded_key"))) > 1
    )
    counts = materialize(
        exploded_keys.groupBy("spelling", "folded_key").agg(
            count("*").alias("n_lines"),
            count_if(has_collision).alias("n_lines_clashing"),
        )
    )
    ambiguous_keys = count_by(counts, "folded_key", "n_spellings").filter(
        col("n_spellings") > 1
    )
    return lookup(counts, ambiguous_keys, "folded_key", "left_semi").select(
        counts.columns
    )
