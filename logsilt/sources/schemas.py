"""Payload schema registry. Schemas are declared per subject and never inferred."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, max_by, struct

from logsilt.functions.basics import regexp_full_match
from logsilt.operators.side_tables import SideTable

ANY_TOPIC = "*"

_VALUE_SUBJECT_SUFFIX = "-value"


class Schema(NamedTuple):
    """One schema version of a subject, with its definition."""

    schema_id: int
    subject: str
    version: int
    definition: str


class SchemaRegistry:
    """Looks up schemas of one format in a schema table, optionally filtered by a subject pattern.

    The driver needs schema definitions to build the query plan. Only those that a log uses are collected.
    """

    def __init__(
        self, table: DataFrame, schema_format: str, subject_pattern: str | None = None
    ):
        schemas = table.where(col("schema_format") == schema_format).select(
            *Schema._fields
        )
        self._rows = (
            schemas
            if subject_pattern is None
            else schemas.where(regexp_full_match(col("subject"), subject_pattern))
        )

    def definitions(self, schema_ids: DataFrame | None = None) -> dict[int, str]:
        """Return definitions by ``schema_id``, oldest version first, optionally restricted to ``schema_ids``."""
        schemas = (
            self._rows
            if schema_ids is None
            else self._rows.join(schema_ids.distinct(), "schema_id", "semi")
        )
        sorted_rows = sorted(
            schemas.select("version", "schema_id", "definition").collect()
        )
        return {schema_id: definition for _, schema_id, definition in sorted_rows}

    def by_topic(self, log: DataFrame) -> dict[str, Schema]:
        """Return the latest schema for each topic in ``log`` that is registered as a subject, plus the ``*`` fallback."""
        fallback = self._rows.where(col("subject") == ANY_TOPIC)
        return _collect_latest_schemas(
            self._of_topics(log, col("topic")).unionByName(fallback)
        )

    def by_framed_topic(
        self, log: DataFrame, version: int | None = None
    ) -> dict[str, Schema]:
        """Return the ``<topic>-value`` schema for each framed topic in ``log``, at ``version`` (default: latest)."""
        schemas = self._of_topics(
            self.framed_topics(log), concat("topic", lit(_VALUE_SUBJECT_SUFFIX))
        )
        schemas_by_subject = _collect_latest_schemas(
            schemas if version is None else schemas.where(col("version") == version)
        )
        return {
            subject.removesuffix(_VALUE_SUBJECT_SUFFIX): schema
            for subject, schema in schemas_by_subject.items()
        }

    def framed_topics(self, log: DataFrame) -> DataFrame:
        """Return the rows whose topic is not registered as a subject. Their payloads embed a schema ID."""
        subjects = SideTable(
            self._rows.select(col("subject").alias("topic")).distinct()
        )
        return subjects.join_to(log, ["topic"], "anti", salt_by="msg_offset")

    def _of_topics(self, log: DataFrame, subject: Column) -> DataFrame:
        return self._rows.join(
            log.select(subject.alias("subject")).distinct(), "subject", "semi"
        )


def _collect_latest_schemas(schemas: DataFrame) -> dict[str, Schema]:
    latest_schema = max_by(struct(*Schema._fields), struct("version", "schema_id"))
    return {
        subject: Schema(*schema)
        for subject, schema in sorted(
            schemas.groupBy("subject").agg(latest_schema).collect()
        )
    }
