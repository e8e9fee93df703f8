"""String encoding and casting of untyped values from input files.

Each value is encoded as a string whose first character identifies its kind, similar to spreadsheet
input: ``'007`` is text, ``7`` a number, ``true`` a boolean, ``@2021-03-04 10:00:00`` a date, and
``[7]`` or ``{"a":7}`` is nested.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, substr, substring, when

from decant.functions.numbers import try_number, try_whole_number
from decant.functions.rules import decode
from decant.sources.xlsx import DATE_MARKER, TEXT_MARKER

TEXT, NUMBER, BOOLEAN, DATE, NESTED = KINDS = (
    "text",
    "number",
    "boolean",
    "date",
    "nested",
)

_KIND_BY_PREFIX = {
    TEXT_MARKER: TEXT,
    DATE_MARKER: DATE,
    "t": BOOLEAN,
    "f": BOOLEAN,
    "[": NESTED,
    "{": NESTED,
}

# JSON patterns: a string after its opening quote, a key, and everything through the next non-key string's opening quote.
_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"'
JSON_KEY = rf'"{_REST_OF_STRING}\s*+:'
_UP_TO_STRING_VALUE = rf'\G(?:[^"]++|{JSON_KEY})*+"'

# A JSON number that may lose precision as a double, and a template matching up to the next value of a given pattern.
_LONG_NUMBER = r"-?(?=[0-9.]{16}|[0-9.]++[eE])(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?![\w.+-])"
_UP_TO_VALUE = rf'\G(?:[^":]++|"{_REST_OF_STRING}|:(?!\s*+{{0}}))*+:\s*+'


def mark_string_values(json_text: Column) -> Column:
    """Prefix each JSON string value with the text marker so ``"3"`` and ``3`` remain distinct after parsing."""
    return regexp_replace(
        json_text, f"({_UP_TO_STRING_VALUE})({_REST_OF_STRING})", f"$1{TEXT_MARKER}$2"
    )


def quote_long_numbers(marked_json: Column) -> Column:
    """Quote long numbers in marked JSON, without adding a marker, so the parser does not round them to doubles."""
    quoted = regexp_replace(
        marked_json, f"({_UP_TO_VALUE.format(_LONG_NUMBER)})({_LONG_NUMBER})", '$1"$2"'
    )
    return when(marked_json.rlike("[0-9](?:[eE]|[0-9.]{15})"), quoted).otherwise(
        marked_json
    )


def value_kind(value: Column) -> Column:
    """Classify a non-null value as one of :data:`KINDS`."""
    return decode(substring(value, 1, 1), _KIND_BY_PREFIX, NUMBER)


def strip_marker(value: Column) -> Column:
    """Remove the leading marker from a text or date value."""
    return substr(value, lit(2))


def number(value: Column) -> Column:
    """Cast a value of kind ``NUMBER`` to double."""
    return value.cast("double")


def as_text(value: Column, kinds: Sequence[str]) -> Column:
    """Return the value's original string if it is text or its kind is in ``kinds``, otherwise null."""
    text = when(value.startswith(TEXT_MARKER), strip_marker(value))
    if DATE in kinds:
        text = text.when(value.startswith(DATE_MARKER), strip_marker(value))
    if NESTED in kinds:
        unquoted = regexp_replace(
            value, "(" + _UP_TO_VALUE.format('"[-0-9]') + ')"([^"]*+)"', "$1$2"
        )
        original_json = regexp_replace(
            unquoted, f"({_UP_TO_STRING_VALUE}){TEXT_MARKER}({_REST_OF_STRING})", "$1$2"
        )
        text = text.when(value_kind(value) == NESTED, original_json)
    if unmarked_kinds := [kind for kind in (NUMBER, BOOLEAN) if kind in kinds]:
        text = text.when(value_kind(value).isin(unmarked_kinds), value)
    return text


def try_cast_value(
    value: Column, type_name: str, string_kinds: Sequence[str] = (TEXT,)
) -> Column:
    """Cast an encoded value to ``type_name``, returning null on a mismatch. Numeric types accept decimal text."""
    match type_name:
        case "string":
            return as_text(value, string_kinds)
        case "bigint":
            return try_whole_number(
                when(value.startswith(TEXT_MARKER), strip_marker(value)).otherwise(
                    value
                )
            )
        case "double":
            from_text = when(
                value.startswith(TEXT_MARKER), try_number(strip_marker(value))
            )
            return from_text.when(value_kind(value) == NUMBER, number(value))
        case "timestamp_ntz":
            return when(
                value.startswith(DATE_MARKER), strip_marker(value).try_cast(type_name)
            )
        case "boolean":
            return when(value_kind(value) == BOOLEAN, value == "true")
    raise TypeError(
        f"Values cannot be read as {type_name}; use string, bigint, double, timestamp_ntz or boolean."
    )
