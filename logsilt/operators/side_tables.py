"""Joins between a log and lookup tables of shard, batch or file metadata."""

from collections.abc import Sequence
from copy import copy

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
)

from logsilt.session import checkpoint_to_table

BROADCAST_ROWS_SETTING = "spark.logsilt.broadcastRows"
_DEFAULT_MAX_BROADCAST_ROWS = 200_000
_MAX_BROADCAST_BYTES = 40 * 2**20
_MAX_INLINE_ROWS = 5_000
_NUM_SALT_BUCKETS = 32


def get_broadcast_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows that a ``SideTable`` will broadcast."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(_DEFAULT_MAX_BROADCAST_ROWS)))


class SideTable:
    """A materialized lookup table that is usually small but grows with the number of shards.

    It is broadcast only if it fits within the row and byte limits. Otherwise it is checkpointed to shared
    storage and uses a shuffle join, optionally salted to spread a skewed shard across tasks.
    ``row_weight`` lowers the row limit for tables with wide rows. Set ``costly`` if the table is expensive
    to compute or has unbounded row width: it is then always checkpointed first and measured on the executors.
    """

    def __init__(self, df: DataFrame, row_weight: int = 1, costly: bool = False):
        spark = df.sparkSession
        max_rows = get_broadcast_row_limit(spark) // row_weight
        if costly:
            df = checkpoint_to_table(df)
            n_rows, n_bytes = df.agg(
                count("*"), F.sum(octet_length(struct("*").cast("string")))
            ).first()
            is_small = n_rows <= max_rows and (n_bytes or 0) <= _MAX_BROADCAST_BYTES
            # Collected rows are inlined into every query plan, where the driver filters and projects them row by row.
            if not is_small or n_rows > _MAX_INLINE_ROWS:
                self.is_empty = False
                self.is_small = is_small
                self.rows = df
                return
        head = df.limit(max_rows + 1).toArrow()
        self.is_empty = head.num_rows == 0
        self.is_small = (
            head.num_rows <= max_rows and head.nbytes <= _MAX_BROADCAST_BYTES
        )
        if self.is_small:
            self.rows = spark.createDataFrame(head, df.schema).coalesce(1)
        else:
            self.rows = df if costly else checkpoint_to_table(df)

    def where(self, condition: Column | str) -> "SideTable":
        filtered = self._with_rows(self.rows.where(condition))
        filtered.is_empty = filtered.rows.isEmpty()
        return filtered

    def select(self, *columns: str) -> "SideTable":
        return self._with_rows(self.rows.select(*columns))

    def with_column(self, name: str, value: Column) -> "SideTable":
        return self._with_rows(self.rows.withColumn(name, value))

    def join_to(
        self,
        df: DataFrame,
        on: Sequence[str],
        how: str = "left",
        salt_by: str | None = None,
    ) -> DataFrame:
        """Join ``df`` to this table. Set ``salt_by`` to a column of ``df`` if the join keys may be skewed."""
        if self.is_small:
            return df.join(broadcast(self.rows), list(on), how)
        if salt_by is None:
            return df.join(self.rows, list(on), how)
        replicated = self.rows.withColumn(
            "_salt", explode(sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)))
        )
        salted = df.withColumn("_salt", pmod(F.hash(salt_by), lit(_NUM_SALT_BUCKETS)))
        return salted.join(replicated, [*on, "_salt"], how).drop("_salt")

    def _with_rows(self, rows: DataFrame) -> "SideTable":
        clone = copy(self)
        clone.rows = rows
        return clone
