"""Strict JSON parsing in the JVM that preserves each value's JSON type and literal text.

``from_json`` alone ignores trailing content after the first value, and a field read as a string cannot
distinguish ``12`` from ``"12"``. The payload is therefore rewritten with a space after every quote. After
a closing quote this is just whitespace; after an opening quote it marks the string. A parsed value, called
a *node* here, is then a string column whose first character identifies its type:

    null    missing or null       ``{`` or ``[``    object or array, with nested strings still marked
    space   string                otherwise         number or boolean

For duplicate keys, the last value is used.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat,
    concat_ws,
    exists,
    forall,
    from_json,
    get,
    is_valid_utf8,
    isnotnull,
    lit,
    ltrim,
    map_entries,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from logsilt.functions.basics import bind, regexp_full_match

NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"

# Matches the next number outside a string that the parser would reformat: anything but a plain integer.
_LOSSY_NUMBER_PATTERN = (
    rf'\G((?:[^"\d-]++|"[^"]*+"|(?:0|-?[1-9]\d*+)(?![.eE]))*+)({NUMBER})'
)
# Matches the forms such a number can take after parsing.
_REFORMATTED_NUMBER_PATTERN = r'[:,\[](?:0|-?\d++\.|"?-?Inf)'
# Numbers shorter than this round-trip through a double without losing precision.
_LONG_NUMBER_PATTERN = r"[\d.]{16}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_SENTINEL_FIELD = "payload mark"


def parse_object(payload: Column, field_names: Sequence[str]) -> Column:
    """Parse the named fields of a JSON object. Pass the result to ``validate_parsed``, then read it with ``field``."""
    return _parse(payload, _mark_strings(payload), _members_schema(field_names))


def parse_objects(payload: Column, field_names: Sequence[str]) -> Column:
    """Like ``parse_object``, but for an array of objects. A non-array payload is wrapped in an array."""
    return _parse(
        payload,
        _wrap_in_array(payload, _mark_strings(payload)),
        ArrayType(_members_schema(field_names)),
    )


def parse_unmarked(payload: Column, name: str) -> Column:
    """Parse one field at half the cost of ``parse_object``, without preserving its JSON type or literal text."""
    return _parse(
        payload,
        payload.cast("string"),
        StructType([StructField(n, StringType()) for n in (name, _SENTINEL_FIELD)]),
    )


def validate_parsed(parsed: Column, payload: Column, in_array: bool = False) -> Column:
    """Return the parsed value if the payload is exactly one strict UTF-8 JSON value, otherwise null."""
    start, value, end = (get(parsed["values"], i) for i in range(3))
    start, end = (
        (get(sentinel, 0) if in_array else sentinel)[_SENTINEL_FIELD]
        for sentinel in (start, end)
    )
    sentinels_match = (
        (start == end) & (end == _seal(payload)) & (size(parsed["values"]) == 3)
    )
    is_valid = (
        parsed["broken"].isNull()
        & sentinels_match
        & is_valid_utf8(payload.cast("string"))
    )
    if in_array:
        is_valid &= (_is_array(payload) | (size(value) == 1)) & forall(value, isnotnull)
    return when(is_valid, value)


def preserve_number_literals(
    value: Column,
    payload: Column,
    field_names: Sequence[str],
    spelled: Sequence[str],
    exact_fields: Sequence[str] = (),
    in_array: bool = False,
) -> Column:
    """Preserve numeric literals in the ``spelled`` fields and exact numeric values in ``exact_fields``.

    ``value`` comes from ``validate_parsed``. The parser converts fractional numbers to doubles, so affected
    payloads are reparsed with those numbers quoted. They have no string marker, so they still read as numbers.
    """

    def has_fraction(members: Column, selected_names: Sequence[str]) -> Column:
        non_string_nodes = (
            when(~is_string(field(members, name)), field(members, name))
            for name in selected_names
        )
        return concat_ws(",", lit(""), *non_string_nodes).rlike(
            _REFORMATTED_NUMBER_PATTERN
        )

    def needs_reparse(members: Column) -> Column:
        return has_fraction(members, spelled) | has_fraction(
            members, exact_fields
        ) & payload.cast("string").rlike(_LONG_NUMBER_PATTERN)

    quoted_json = regexp_replace(
        _mark_strings(payload), _LOSSY_NUMBER_PATTERN, '$1"$2"'
    )
    if in_array:
        reparsed = from_json(
            _wrap_in_array(payload, quoted_json),
            ArrayType(_members_schema(field_names)),
        )
        return when(exists(value, needs_reparse), reparsed).otherwise(value)
    return when(
        needs_reparse(value), from_json(quoted_json, _members_schema(field_names))
    ).otherwise(value)


def field(members: Column, name: str) -> Column:
    """Return the node for one field of a parsed object."""
    return members[f" {name}"]


def parsed_field_names(schema: StructType) -> set[str]:
    """Return the names that ``field`` can read from a parsed object with this schema."""
    return {name[1:] for name in schema.names if name.startswith(" ")}


def object_members(node: Column, field_names: Sequence[str]) -> Column:
    """Parse the named fields of an object node for use with ``field``; null for any other node."""
    return from_json(when(is_object(node), node), _members_schema(field_names))


def get_at_path(node: Column, path: Sequence[str]) -> Column:
    """Return the nested node at ``path``; null if any parent along the path is not an object."""
    for name in path:
        node = field(object_members(node, [name]), name)
    return node


def array_elements(node: Column) -> Column:
    """Return the elements of an array node; null for any other node."""
    return from_json(when(node.startswith("["), node), "array<string>")


def entries(node: Column) -> Column:
    """Convert an object node to an array of (key node, value node); null for any other node."""

    def get_last_indices(sorted_keys: Column) -> Column:
        last_occurrences = F.filter(
            sorted_keys,
            lambda entry, i: ~get(sorted_keys, i + 1)["key"].eqNullSafe(entry["key"]),
        )
        return sort_array(last_occurrences["at"])

    def deduplicate_keys(pairs: Column) -> Column:
        sorted_keys = sort_array(
            transform(
                pairs, lambda pair, i: struct(pair["key"].alias("key"), i.alias("at"))
            )
        )
        deduplicated = transform(
            bind(sorted_keys, get_last_indices), lambda i: get(pairs, i)
        )
        return when(size(array_distinct(pairs["key"])) == size(pairs), pairs).otherwise(
            deduplicated
        )

    return bind(
        map_entries(from_json(when(is_object(node), node), "map<string,string>")),
        deduplicate_keys,
    )


def is_object(node: Column) -> Column:
    return node.startswith("{")


def is_string(node: Column) -> Column:
    return node.startswith(" ")


def is_boolean(node: Column) -> Column:
    return node.isin("true", "false")


def is_number(node: Column) -> Column:
    return F.ascii(node).between(ord("-"), ord("9"))


def string(node: Column) -> Column:
    """Return the content of a string node; null for any other node."""
    return when(is_string(node), substr(node, lit(2)))


def to_string_node(content: Column) -> Column:
    """Convert a string to a node by prepending the string marker."""
    return concat(lit(" "), content)


def text(node: Column) -> Column:
    """Return a string's content or the literal text of a number or boolean; null for any other node."""
    return when(is_string(node), substr(node, lit(2))).when(
        ~(is_object(node) | node.startswith("[")), node
    )


def numeric_text(node: Column) -> Column:
    """Return the text of a number, or of a string containing only a JSON number; null for any other node."""
    return when(regexp_full_match(node, f" ?{NUMBER}"), ltrim(node))


def _mark_strings(payload: Column) -> Column:
    raw = payload.cast("string")
    # Rewrite escaped backslashes and quotes as Unicode escapes, so every remaining quote delimits a string.
    normalized = replace(
        replace(raw, lit("\\\\"), lit("\\u005c")), lit('\\"'), lit("\\u0022")
    )
    return replace(
        when(raw.contains("\\"), normalized).otherwise(raw), lit('"'), lit('" ')
    )


def _is_array(payload: Column) -> Column:
    return ltrim(
        substring_index(payload.cast("string"), "{", 1), lit(" \t\r\n")
    ).startswith("[")


def _wrap_in_array(payload: Column, json_text: Column) -> Column:
    is_array = _is_array(payload)
    return concat(
        when(is_array, "").otherwise("["), json_text, when(is_array, "").otherwise("]")
    )


def _members_schema(field_names: Sequence[str]) -> StructType:
    return StructType(
        [
            StructField(name, StringType())
            for name in [
                *(f" {n}" for n in dict.fromkeys(field_names)),
                _SENTINEL_FIELD,
            ]
        ]
    )


def _seal(payload: Column) -> Column:
    return xxhash64(payload).cast("string")


def _parse(payload: Column, json_text: Column, value_type: DataType) -> Column:
    """Parse JSON between two sentinels, which come first and third only if the payload is exactly one value.

    The sentinels contain the payload's hash, so a payload cannot spoof them.
    """
    opening, closing = "[]" if isinstance(value_type, ArrayType) else "  "
    sentinel = (
        lit(f'{opening}{{"{_SENTINEL_FIELD}":"'),
        _seal(payload),
        lit(f'"}}{closing}'),
    )
    envelope = concat(
        lit('{"values":['),
        *sentinel,
        lit(","),
        json_text,
        lit(","),
        *sentinel,
        lit("]}"),
    )
    envelope_schema = StructType(
        [
            StructField("values", ArrayType(value_type)),
            StructField("broken", StringType()),
        ]
    )
    return from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS)
