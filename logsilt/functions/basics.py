"""General-purpose column expressions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    create_map,
    explode,
    lit,
    lower,
    octet_length,
    sha2,
    transform,
    try_element_at,
    unhex,
)


def div(value: Column, divisor: int) -> Column:
    """Divide using exact integer arithmetic, truncating toward zero."""
    return call_function("div", value, lit(divisor))


def regexp_full_match(text: Column, pattern: str) -> Column:
    """Return whether a regular expression matches all of ``text``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def evaluate_once(value: Column) -> Column:
    """Wrap a projected expression so that downstream filters reuse its result instead of recomputing it.

    Catalyst's predicate pushdown inlines the projected expression into the filter, which would parse
    a payload once per reference. A generator acts as a pushdown barrier.
    """
    return explode(array(value))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return transform(array(value), func)[0]


def map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is missing."""
    if not mapping:
        return lit(None).cast("string")
    return try_element_at(
        create_map(*(lit(part) for entry in mapping.items() for part in entry)), key
    )


def quoted(name: str) -> str:
    """Quote an arbitrary string as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def binary_or_empty(name: str) -> Column:
    """Return a binary column with nulls replaced by empty bytes."""
    return coalesce(name, lit(b""))


def payload_size() -> Column:
    """Return the size of a message's payload in bytes."""
    return octet_length(binary_or_empty("payload")).cast("bigint")


def payload_digest() -> Column:
    """Return the payload's 32-byte SHA-256 digest, used to compare payloads without shuffling them."""
    return unhex(sha2(binary_or_empty("payload"), 256))


def lower_hex(data: Column | str) -> Column:
    """Encode bytes as lowercase hex."""
    return lower(F.hex(data))
