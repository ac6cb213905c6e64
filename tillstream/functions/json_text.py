"""Parse untrusted JSON messages against a declared schema and serialize rows to JSON."""

import re
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    explode,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from tillstream.functions.values import to_column, coalesce_zero
from tillstream.schemas import STRING, build_schema

# A schemaless JSON object. Numbers keep up to 38 digits instead of being converted to double.
JSON_OBJECT_TYPE = MapType(STRING, VariantType())

# Maps variant type names to JSON type names; all unlisted types are numbers.
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# Randomly generated so that message producers cannot forge it.
_SENTINEL = f"x{uuid4().hex}"
# Starting at the end of the previous match, group 1 captures everything before the next unquoted
# number that has a fraction, an exponent or more than 18 digits. Group 2 captures that number.
_LOSSY_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9]{1,18}+(?![0-9.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,}\]])"
)


def json_object(
    text: Column | str, schema: StructType, variant_first: bool = False
) -> Column:
    """Parse ``text`` as exactly one JSON object, returning null for any other input.

    Fields that do not match ``schema`` become null and the rest are kept. Declare numbers as
    strings and convert them with :func:`cast_fields` so that quoted numbers are accepted too.

    Messages that do not match the schema are reparsed as a variant to distinguish a schema
    mismatch from malformed JSON. Decimals are quoted first so ``12.0`` is not read as an integer.
    To preserve numbers in a ``JSON_OBJECT_TYPE`` field, set ``variant_first``, which tries the
    variant parser on the unmodified text first. The result is a single-row generator, which blocks
    predicate pushdown so that the parse is evaluated only once per message.
    """
    wrapper_schema = build_schema(
        **{_SENTINEL: ArrayType(build_schema(schema, seal=STRING))}
    )
    fast_path_result = from_json(
        _wrap_with_sentinel(text),
        build_schema(wrapper_schema, misfit=STRING),
        _STRICT_JSON_OPTIONS,
    )

    def parse_via_variant(json_text: Column | str) -> Column:
        variant = try_parse_json(_wrap_with_sentinel(json_text))
        return try_variant_get(variant, "$", wrapper_schema.simpleString())[_SENTINEL]

    def reparse_if_corrupt(parsed: Column) -> Column:
        return when(parsed["misfit"].isNull(), parsed[_SENTINEL]).otherwise(
            parse_via_variant(_quote_lossy_numbers(text))
        )

    def extract_payload(elements: Column) -> Column:
        return when(
            get(elements, 1)["seal"] == _SENTINEL, get(elements, 0).dropFields("seal")
        )

    parse_results = transform(array(fast_path_result), reparse_if_corrupt)
    if variant_first:
        parse_results = array(coalesce(parse_via_variant(text), parse_results[0]))
    return explode(transform(parse_results, extract_payload))


def parse_json_value(text: Column | str) -> Column:
    """Parse exactly one JSON value into a variant, returning null for any other input.

    The result is a single-row generator, as in :func:`json_object`.
    """

    def extract_payload(wrapper: Column) -> Column:
        has_sentinel = (
            try_variant_get(wrapper, f"$.{_SENTINEL}[1].seal", "string") == _SENTINEL
        )
        return when(
            has_sentinel, try_variant_get(wrapper, f"$.{_SENTINEL}[0]", "variant")
        )

    return explode(
        transform(array(try_parse_json(_wrap_with_sentinel(text))), extract_payload)
    )


def _wrap_with_sentinel(text: Column | str) -> Column:
    """Wrap ``text`` with a sentinel so that trailing content can be detected.

    Spark's parsers stop after one value, so the text is valid only if the sentinel comes next.
    """
    return concat(lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"seal":"{_SENTINEL}"}}]}}'))


def _quote_lossy_numbers(text: Column | str, prefix: str = "") -> Column:
    return regexp_replace(text, _LOSSY_NUMBER_PATTERN, f'$1"{prefix}$2"')


def extract_object_lossless(text: Column | str, field_name: str) -> Column:
    """Extract a nested object from a valid message as JSON, preserving numbers as written."""
    field_json = from_json(
        _quote_lossy_numbers(text, _SENTINEL), build_schema(**{field_name: STRING})
    )[field_name]
    return regexp_replace(field_json, f'"{_SENTINEL}([^"]*+)"', "$1")


def may_lose_precision(text: Column | str) -> Column:
    """Cheaply check for numbers a variant may not store exactly; no false negatives."""
    return to_column(text).rlike("[0-9](?:[eE]|[0-9]{18})")


def may_contain_string(text: Column | str, value: str) -> Column:
    """Cheaply check whether a JSON string in ``text`` may equal ``value``; no false negatives."""
    # ASCII letters, digits and underscores can only be escaped with Unicode escape sequences.
    escape = "\\u00" if re.fullmatch(r"\w+", value, re.ASCII) else "\\"
    return to_column(text).contains(f'"{value}"') | to_column(text).contains(escape)


def integer_or_zero(text: Column) -> Column:
    """Parse a quoted or unquoted integer, returning 0 if it is missing or invalid."""
    return coalesce_zero(text.try_cast("long"))


def cast_fields(parsed: Column, schema: StructType) -> list[Column]:
    """Cast a parsed object's string fields to the types in ``schema``; failed casts become null."""
    return [
        parsed[field.name].try_cast(field.dataType).alias(field.name)
        for field in schema
    ]


def json_type(variant: Column) -> Column:
    """Return the JSON type of a variant: object, array, string, boolean, null or number."""
    type_map = create_map(*(lit(item) for pair in _JSON_TYPES.items() for item in pair))
    top_level_type = substring_index(schema_of_variant(variant), "<", 1)
    return coalesce(try_element_at(type_map, top_level_type), lit("number"))


def to_json_message(*fields: Column | str) -> Column:
    """Serialize the given columns as a JSON object, omitting null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "true"})
