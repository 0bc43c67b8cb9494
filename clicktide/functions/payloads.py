"""Parsing and serialization of JSON message payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktide.functions.columns import ColumnOrName, all_of, as_column

# The payload's fields and their types, in the order they are published.
PAYLOAD_FIELDS = {
    "user_id": "int",
    "event_time": "string",
    "value": "int",
    "event_type": "string",
}
PAYLOAD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in PAYLOAD_FIELDS.items()
)

# A simple payload has exactly those fields in that order. Its integers have at most nine digits, and its strings
# contain no quotes, commas, braces or escapes.
_SIMPLE_VALUE_PATTERNS = {"int": r"-?(?:0|[1-9]\d{0,8})", "string": r'"[\w :+-]*"'}
_SIMPLE_FIELDS_PATTERN = ", ?".join(
    f'"{name}": ?{_SIMPLE_VALUE_PATTERNS[data_type]}'
    for name, data_type in PAYLOAD_FIELDS.items()
)
_SIMPLE_PAYLOAD_PATTERN = rf"\A\{{{_SIMPLE_FIELDS_PATTERN}\}}\z"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "__end_of_payload__"


def _parse_simple_payload(text: Column) -> Column:
    """Extract the fields of a simple payload by delimiter position."""

    def extract_field(position: int, data_type: str) -> Column:
        end_delimiter = (",", position) if position < len(PAYLOAD_FIELDS) else ("}", 1)
        prefix = F.substring_index(text, *end_delimiter)
        if data_type == "int":
            return F.substring_index(prefix, ":", -1).try_cast("int")
        return F.substring_index(F.substring_index(prefix, '"', -2), '"', 1)

    indexed_fields = enumerate(PAYLOAD_FIELDS.items(), start=1)
    return F.struct(
        *(
            extract_field(position, data_type).alias(name)
            for position, (name, data_type) in indexed_fields
        )
    )


def _parse_json_payload(text: Column) -> Column:
    """Parse an arbitrary payload with the JSON parser.

    ``from_json`` alone stops after the first value, and returns the same empty struct for ``{}`` and for
    malformed input. The payload is therefore wrapped in an array with a sentinel as the second element: the
    parser reaches the sentinel only if everything before it was one well-formed value. The sentinel is the
    payload's own SHA-256 hash, so the payload cannot contain it.
    """
    sentinel = F.sha2(text, 256)
    wrapped_json = F.concat(
        F.lit("["),
        F.try_validate_utf8(text),
        F.lit(f',{{"{_END_SENTINEL}":"'),
        sentinel,
        F.lit('"}]'),
    )
    parsed = F.from_json(
        wrapped_json,
        f"array<struct<{PAYLOAD_SCHEMA}, {_END_SENTINEL} string>>",
        _STRICT_JSON_OPTIONS,
    )

    def extract_valid_payload(elements: Column) -> Column:
        fields = F.get(elements, 0)
        has_sentinel = (F.size(elements) == 2) & (
            F.get(elements, 1)[_END_SENTINEL] == sentinel
        )
        # An unterminated string only nulls its own field, so revalidate payloads that have a null field.
        is_well_formed = (
            all_of(fields[name].isNotNull() for name in PAYLOAD_FIELDS)
            | F.json_object_keys(text).isNotNull()
        )
        return F.when(has_sentinel & is_well_formed, fields.dropFields(_END_SENTINEL))

    # Bind the result to a lambda variable so that all references share a single parse.
    return F.transform(F.array(parsed), extract_valid_payload)[0]


def parse_payload(payload: ColumnOrName) -> Column:
    """Parse a payload into a struct, returning null unless the bytes are exactly one UTF-8 JSON object.

    A missing or wrongly typed field becomes null without affecting the others. A string field containing another
    JSON type yields that value's compact JSON text, in which ``1.50`` is normalized to ``1.5``.

    Creating a JSON parser for each row is the largest cost of consuming a topic, so simple payloads, which
    publishers normally send, take a fast path that skips the parser. Both paths return the same result.
    """
    text = as_column(payload).cast("string")
    return F.when(
        text.rlike(_SIMPLE_PAYLOAD_PATTERN), _parse_simple_payload(text)
    ).otherwise(_parse_json_payload(text))


def payload_keys(payload: ColumnOrName) -> Column:
    """Return a payload's distinct keys, including undeclared ones, or null unless it is one UTF-8 JSON object."""
    text = as_column(payload).cast("string")
    return F.when(
        text.rlike(_SIMPLE_PAYLOAD_PATTERN), F.lit(list(PAYLOAD_FIELDS))
    ).when(
        _parse_json_payload(text).isNotNull(),
        F.array_distinct(F.json_object_keys(text)),
    )


def to_payload(*fields: ColumnOrName) -> Column:
    """Serialize ``fields`` as a UTF-8 JSON object. Nulls are included, so every message has every field."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).cast("binary")
