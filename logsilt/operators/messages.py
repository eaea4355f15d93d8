"""Filter, deduplicate and reject messages."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from logsilt.functions import json_values as J
from logsilt.functions.basics import evaluate_once, regexp_full_match
from logsilt.model import LOG_COLUMNS, MESSAGE_KEYS

Step = Callable[[DataFrame], DataFrame]

NOT_JSON_OBJECT_ERROR = "payload is no JSON object"


def chain_steps(*steps: Step) -> Step:
    """Compose ``steps`` into a single step that applies them in order."""
    return lambda df: reduce(lambda result, step: step(result), steps, df)


@dataclass(frozen=True)
class Subscription:
    """The topics to archive. Patterns must match the full name, and an explicit topic list takes precedence."""

    include: str | None = None
    exclude: str | None = None
    topics: Sequence[str] = ()

    def __post_init__(self):
        if self.include and self.exclude:
            raise ValueError(
                "a subscription takes a pattern to include or one to exclude, not both"
            )

    def keeps(self) -> Column:
        topic = col("topic")
        if self.topics:
            return topic.isin(*self.topics)
        if self.exclude:
            return ~regexp_full_match(topic, self.exclude)
        return regexp_full_match(topic, self.include) if self.include else lit(True)


def select_topics(log: DataFrame, subscription: Subscription) -> DataFrame:
    """Filter the log to the subscribed topics."""
    return log.where(subscription.keeps())


def select_per_message(log: DataFrame, **columns: Column) -> DataFrame:
    """Select the message keys and ``columns``, then deduplicate. The columns are computed before the shuffle."""
    return log.select(
        *MESSAGE_KEYS, *(column.alias(name) for name, column in columns.items())
    ).distinct()


def transform_log(log: DataFrame, transform: Step | None) -> DataFrame:
    """Apply an optional transform that rewrites or drops messages. It must not change their shard or offset.

    If its output has a ``json`` column, the route reuses it, so it must match the final payload.
    """
    if transform is None:
        return log
    transformed_df = log.transform(transform)
    if missing := [name for name in LOG_COLUMNS if name not in transformed_df.columns]:
        raise ValueError(f"the transform dropped the columns {', '.join(missing)}")
    return transformed_df


def parse_json(log: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse the top-level ``fields`` into a ``json`` column, which is null unless the payload is a JSON object.

    Steps call this for the fields they need. Call it up front with all of them to parse only once.
    """
    if get_parsed_fields(log) >= set(fields):
        return log
    names = sorted(get_parsed_fields(log) | set(fields))
    payload = col("payload")
    json = col("json")
    parsed_df = log.withColumn(
        "json", evaluate_once(J.parse_object(payload, names))
    ).withColumn("json", J.validate_parsed(json, payload))
    return parsed_df.withColumn(
        "json",
        evaluate_once(J.preserve_number_literals(json, payload, names, spelled=names)),
    )


def get_parsed_fields(log: DataFrame) -> set[str]:
    """Return the names of the fields already parsed by ``parse_json``."""
    return (
        J.parsed_field_names(log.schema["json"].dataType)
        if "json" in log.columns
        else set()
    )


def flag(df: DataFrame, failed: Column, reason: Column | str) -> DataFrame:
    """Set ``error`` to ``reason`` on failed rows, preserving any error from an earlier step."""
    error = when(failed, reason)
    return df.withColumn(
        "error", coalesce("error", error) if "error" in df.columns else error
    )


def split_rejects(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid and rejected rows based on ``error``."""
    return df.where(isnull("error")), df.where(isnotnull("error"))
