"""Strict parsing and lossless serialisation of JSON objects."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    replace,
    size,
    struct,
    to_json,
    when,
)

from tremorlake.functions.columns import ColumnOrName, as_column

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "faulty_text",
}


def parse_json_strict(text: ColumnOrName, object_type: str) -> Column:
    """Parse text or UTF-8 bytes in one pass, into a struct for `extract_valid_object` to validate.

    `from_json` alone returns the same all-null struct for `{}` as for malformed input, and ignores
    anything after the first value. The text is therefore parsed as the contents of an array, inside
    a wrapper whose last member is only reached if the text was complete. A field with a type
    mismatch becomes null without affecting other fields.

    Input containing a closing bracket could terminate that array early, so it must also be valid
    as an object member's value. Only a single JSON value passes both checks.
    """
    text = as_column(text).cast("string")
    as_member = json_object_keys(concat(lit('{"value":'), text, lit("}")))
    as_array = concat(lit('{"values":['), text, lit('],"complete":true}'))
    wrapped = when(~text.contains("]") | as_member.isNotNull(), as_array)
    wrapper_schema = (
        f"values array<{object_type}>, complete boolean, faulty_text string"
    )
    return from_json(wrapped, wrapper_schema, _PARSER_OPTIONS)


def extract_valid_object(parsed: ColumnOrName) -> Column:
    """Return the object from `parse_json_strict`, or null unless the input was exactly one object.

    `from_json` recovers from some syntax errors just as it does from a numeric type mismatch. To
    distinguish the two, the few records it flags as corrupt are parsed again.
    """
    parsed = as_column(parsed)
    values = parsed["values"]
    corrupt_record = parsed["faulty_text"]
    is_valid_json = (
        corrupt_record.isNull() | json_object_keys(corrupt_record).isNotNull()
    )
    return when(
        parsed["complete"] & (size(values) == 1) & is_valid_json, get(values, 0)
    )


def to_json_object(*columns: ColumnOrName) -> Column:
    """Serialise the columns as a single-line JSON object, including null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def remove_line_breaks(json_text: ColumnOrName) -> Column:
    """Replace line breaks with spaces. Valid JSON only has them between tokens, not in values."""
    space = lit(" ")
    return replace(replace(as_column(json_text), lit("\n"), space), lit("\r"), space)
