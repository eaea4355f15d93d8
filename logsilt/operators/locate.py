"""Locate offsets in an archive using only file names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from logsilt.model import ROOT_SHARD_KEYS, SHARD_KEYS
from logsilt.operators.scans import forward_fill

_LOOKUP_KEYS = (*ROOT_SHARD_KEYS, "folder")


def locate_offsets(lookups: DataFrame, files: DataFrame) -> DataFrame:
    """Return the file expected to contain each requested offset in a root, shard and folder, or null if none.

    Picks the highest batch offset at or below the requested offset, breaking ties by highest generation,
    then lowest path. Files and lookups are merged in offset order (an as-of join) to avoid comparing
    each lookup with every file.
    """
    preferred_file = F.min(struct("batch_offset", -col("generation"), "path"))
    batch_starts = files.groupBy(
        *_LOOKUP_KEYS, col("batch_offset").alias("msg_offset")
    ).agg(preferred_file.alias("starts"))
    merged_df = lookups.select(*_LOOKUP_KEYS, "msg_offset").unionByName(
        batch_starts, allowMissingColumns=True
    )
    filled_df = forward_fill(
        merged_df,
        _LOOKUP_KEYS,
        col("msg_offset"),
        {"file": col("starts")},
        inclusive=True,
    )
    return filled_df.where("starts IS NULL").select(
        *ROOT_SHARD_KEYS, "msg_offset", "file.path", "file.batch_offset"
    )


def plan_backfill(
    backup_files: DataFrame, parsed_files: DataFrame, needs_backfill: Column
) -> DataFrame:
    """Return the backup files whose offset ranges overlap the parsed files matching ``needs_backfill``.

    A file's offset range extends to the next batch in its shard. An overlap always begins at the start of
    the later batch, so a single pass over the batch starts finds each overlap exactly once.
    """
    offset = col("batch_offset")
    batch_starts = (
        backup_files.select(*SHARD_KEYS, offset, offset.alias("backup_batch"))
        .unionByName(
            parsed_files.select(
                *SHARD_KEYS, offset, needs_backfill.cast("int").alias("n")
            ),
            allowMissingColumns=True,
        )
        .groupBy(*SHARD_KEYS, offset)
        .agg(F.max("backup_batch").alias("backup_batch"), F.sum("n").alias("n_spoiled"))
    )
    fill_columns = {name: col(name) for name in ("backup_batch", "n_spoiled")}
    overlaps = forward_fill(
        batch_starts, SHARD_KEYS, offset, fill_columns, inclusive=True
    ).where("n_spoiled > 0")
    required_batches = overlaps.groupBy(*SHARD_KEYS, "backup_batch").agg(
        F.sum("n_spoiled").alias("n_spoiled"), F.min(offset).alias("read_from")
    )
    files = backup_files.join(
        required_batches.withColumnRenamed("backup_batch", "batch_offset"),
        [*SHARD_KEYS, "batch_offset"],
    )
    return files.select("path", "size_bytes", "n_spoiled", "read_from")
