"""Strict parsing of JSON strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    md5,
    size,
    transform,
    when,
)


def parse_json_strict(text: Column | str, schema: str) -> Column:
    """Parse ``text`` into a struct matching ``schema``, or return null unless it is exactly one JSON object.

    On its own, ``from_json`` returns partial results for malformed input and ignores trailing content. To detect both,
    the input is wrapped in an array that must have exactly one other element: a sentinel holding the input's hash,
    which the input itself cannot contain. NaN and Infinity are accepted as numbers.
    """
    sentinel = md5(text)
    envelope = from_json(
        concat(lit('{"values":['), text, lit(',{"_seal":"'), sentinel, lit('"}]}')),
        f"values array<struct<{schema}, _seal string>>, damaged string",
        {
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "true",
            "columnNameOfCorruptRecord": "damaged",
        },
    )

    def extract_payload(parsed: Column) -> Column:
        values = parsed["values"]
        is_valid = (
            parsed["damaged"].isNull()
            & (size(values) == 2)
            & (get(values, 1)["_seal"] == sentinel)
        )
        return when(is_valid, get(values, 0).dropFields("_seal"))

    # Bind the envelope to a lambda variable so the JSON is parsed only once, however many fields are read later.
    return transform(array(envelope), extract_payload)[0]
