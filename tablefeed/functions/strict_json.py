"""Strict parsing of JSON objects.

``from_json`` is too permissive for validation: it ignores trailing text, unwraps arrays,
and coerces values of any type into string fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType, VariantType

from tablefeed.functions.once import evaluate_once, with_column_once

NO_LIMIT = str(2**31 - 1)
OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": NO_LIMIT,
    "maxNumLen": NO_LIMIT,
    "maxNestingDepth": NO_LIMIT,
    "columnNameOfCorruptRecord": "error",
}
# Variants are built recursively, which is safe up to this nesting depth.
MAX_SAFE_DEPTH = 1000


def with_json_object(
    df: DataFrame, name: str, text: Column, schema: StructType
) -> DataFrame:
    """Add struct column ``name``, which is null unless ``text`` is a single valid JSON object matching ``schema``.

    A field matches if it is missing, null or of its declared type. There is no coercion from quoted
    numbers to numbers, fractions to integers, or numbers to strings. Nested string fields are not
    type-checked. Fields outside the schema are ignored, regardless of name or nesting depth.

    The text is parsed as the first value of a map with two sentinel keys derived from the text's hash.
    Finding exactly those keys confirms that there is no trailing content. String fields are parsed as
    variants to preserve their JSON type; only a JSON string can then be cast to binary.
    """
    string_fields = [field.name for field in schema if field.dataType == StringType()]
    parse_fields = [
        StructField(
            field.name, VariantType() if field.name in string_fields else field.dataType
        )
        for field in schema
    ]
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit('{"sealed":{"'),
        sentinel,
        F.lit('":'),
        text,
        F.lit(',"'),
        sentinel,
        F.lit('.":null}}'),
    )

    # Failed parses are far slower than successful ones, and checking for a closing brace catches most bad input.
    should_parse = F.rtrim(text, F.lit(" \t\r\n")).endswith("}")
    if string_fields:
        # Parse string fields as plain strings first to reject values nested too deeply to convert to a variant.
        string_parse_expr = _parse(wrapped_json, schema)
        should_parse &= (F.octet_length(text) < MAX_SAFE_DEPTH) | evaluate_once(
            string_parse_expr, lambda parsed: parsed.error.isNull()
        )

    wrapper_map = F.col("_parsed.sealed")
    payload = F.get(F.map_values(wrapper_map), 0)
    values = [
        (
            payload[key].try_cast("binary").cast("string")
            if key in string_fields
            else payload[key]
        )
        for key in schema.names
    ]
    converted = F.struct(
        *[value.alias(key) for key, value in zip(schema.names, values)]
    )
    has_expected_keys = F.map_keys(wrapper_map) == F.array(
        sentinel, F.concat(sentinel, F.lit("."))
    )
    is_valid = F.col("_parsed.error").isNull() & has_expected_keys & payload.isNotNull()
    for key in string_fields:
        is_valid &= (
            F.col(name)[key].isNotNull()
            | payload[key].isNull()
            | F.is_variant_null(payload[key])
        )
    parse_expr = _parse(F.when(should_parse, wrapped_json), StructType(parse_fields))
    parsed_df = with_column_once(
        with_column_once(df, "_parsed", parse_expr), name, converted
    )
    return parsed_df.withColumn(name, F.when(is_valid, F.col(name))).drop("_parsed")


def _parse(wrapped_json: Column, schema: StructType) -> Column:
    wrapper_schema = (
        StructType().add("sealed", MapType(StringType(), schema)).add("error", "string")
    )
    return F.from_json(wrapped_json, wrapper_schema, OPTIONS)
