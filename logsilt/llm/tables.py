"""Intermediate tables in the shared checkpoint directory, and DataFrame helpers used by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    xxhash64,
)

from logsilt.session import overridden, new_scratch_path, get_checkpoint_dir
from logsilt.storage import Folder, Scratch

# Makes Spark delete a query's shuffle files when it ends, instead of waiting for garbage collection.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33


def stored(df: DataFrame, location: str | None = None) -> DataFrame:
    """Materialize ``df`` as a Parquet table that survives executor loss, by default in the checkpoint directory.

    A join to a materialized table reshuffles both sides, which lets adaptive query execution split skewed
    partitions. A join directly to an aggregation cannot be split.
    """
    spark = df.sparkSession
    location = location or new_scratch_path(spark, "corpus")
    with overridden(spark, _SHUFFLE_CLEANUP, "true"):
        df.write.parquet(location, compression="zstd")
    return spark.read.schema(df.schema).parquet(location)


class Workspace(Scratch):
    """A new checkpoint subdirectory for temporary tables, which are deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        super().__init__(Folder.of(spark, get_checkpoint_dir(spark)), "logsilt")
        self._tables = 0

    def store(self, df: DataFrame) -> DataFrame:
        self._tables += 1
        return stored(df, f"{self.uri}/table-{self._tables}")


def with_global_row_index(
    df: DataFrame, order_by: list[Column], index_col: str, workspace: Workspace
) -> DataFrame:
    """Add a zero-based global row index in ``order_by`` order. Only partition row counts go through a single task."""
    sorted_df = workspace.store(
        df.orderBy(*order_by).select(
            struct("*").alias("row"), row_number().alias("place")
        )
    )
    sorted_df = sorted_df.withColumn("part", shiftright("place", _ROW_BITS))
    preceding_rows = F.sum("count").over(Window.orderBy("part")) - col("count")
    partition_offsets = (
        sorted_df.groupBy("part").count().select("part", preceding_rows.alias("start"))
    )
    row_index = col("start") + col("place").bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.join(broadcast(partition_offsets), "part").select(
        "row.*", row_index.alias(index_col)
    )


def row_number() -> Column:
    """Return a unique row id. Materialize it before relying on it, as a retry may assign different values."""
    return monotonically_increasing_id()


def document_key() -> Column:
    """Return a composite key of id and text hash that identifies documents even with null or duplicate ids."""
    return struct(col("doc_id"), xxhash64(text_or_empty()).alias("text_hash"))


def id_sort_key(doc_id: Column, *tiebreakers: Column) -> Column:
    """Return a sort key that orders by id, nulls last, and then by ``tiebreakers``."""
    return struct(
        *(
            column.alias(f"by{n}")
            for n, column in enumerate((doc_id.isNull(), doc_id, *tiebreakers))
        )
    )


def text_or_empty() -> Column:
    return coalesce("text", lit(""))
