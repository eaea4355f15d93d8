"""Reports built from an archive's object listing, without reading the archived files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    explode,
    isnotnull,
    lit,
    substring_index,
)

from logsilt.functions.paths import HOURS, SUCCESS_MARKER, offset_folder
from logsilt.model import MESSAGE_KEYS
from logsilt.operators import listing, locate
from logsilt.operators.event_time import time_from_json
from logsilt.operators.listing import FILE_COLUMNS, filter_data_files, with_file_columns
from logsilt.operators.messages import select_per_message
from logsilt.operators.naming import (
    DestinationConfig,
    PathTemplate,
    find_path_collisions,
    hash_prefix,
    deterministic_hex,
)
from logsilt.operators.side_tables import SideTable
from logsilt.plans import SNAPSHOT_MS
from logsilt.sources.tables import read_log, read_table

DATED_PATH_TEMPLATE = "{topic}/{partition}/{currentDate}_{currentTime}_{generation}_{kafkaPartition}_{fmOffset}"


def list_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """List archive files, flagging non-data objects and excluding success markers."""
    objects = _read_listing(spark, data_dir).where(
        substring_index("path", "/", -1) != SUCCESS_MARKER
    )
    return with_file_columns(objects).select(
        "path", "is_data", *FILE_COLUMNS, "size_bytes"
    )


def late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find folders that received files after their success marker was written."""
    return listing.find_folders_with_late_files(_read_listing(spark, data_dir))


def unmarked_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find old folders that will never be finalized because a newer folder already has a success marker."""
    return listing.find_unmarked_folders(
        _read_listing(spark, data_dir),
        {"daily": "day", "hourly": "hour", "minutely": "minute"},
    )


def uncommitted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files published without an offset commit, which readers should not rely on yet."""
    commits = read_table(spark, data_dir, "offset_commits")
    return listing.find_uncommitted_files(
        _read_listing(spark, data_dir), commits, SNAPSHOT_MS
    )


def locate_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the file expected to contain each message in both the backup and the hourly archive."""
    event_times = select_per_message(
        time_from_json(read_log(spark, data_dir)), event_ms=col("event_ms")
    )
    folders_by_root = create_map(
        lit("backup"), offset_folder(), lit("hourly"), HOURS.folder(col("event_ms"))
    )
    lookups = event_times.select(
        *MESSAGE_KEYS, explode(folders_by_root).alias("root", "folder")
    ).dropna(subset="folder")
    return locate.locate_offsets(
        lookups, filter_data_files(_read_listing(spark, data_dir), "backup", "hourly")
    )


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the backup files needed to backfill one corrupted daily partition."""
    objects = _read_listing(spark, data_dir)
    needs_backfill = col("folder") == "dt=2024-10-31"
    return locate.plan_backfill(
        filter_data_files(objects, "backup"),
        filter_data_files(objects, "daily"),
        needs_backfill,
    )


def path_template(
    spark: SparkSession, data_dir: str, template: str = DATED_PATH_TEMPLATE
) -> DataFrame:
    """Preview the path that a template would generate for each file, and flag collisions."""
    topic, folder = col("topic"), col("folder")
    rendered_path = PathTemplate(template).fill(topic, folder, lit(SNAPSHOT_MS))
    new_path = concat("root", lit("/"), rendered_path, "extension")
    renamed = filter_data_files(_read_listing(spark, data_dir)).withColumn(
        "new_path", new_path
    )
    collisions = SideTable(
        find_path_collisions(renamed, "new_path").withColumn("shared", lit(True))
    )
    return collisions.join_to(renamed, ["new_path"], salt_by="path").select(
        "path",
        "new_path",
        isnotnull("shared").alias("collides"),
        deterministic_hex(topic, folder).alias("random_hex"),
    )


def destination_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each file's destination in a store that switches roots at a cutover date and hash-prefixes its keys."""
    destination_config = DestinationConfig(
        "lake1", cutover=date(2024, 11, 1), after_cutover="lake2", spread=True
    )
    topic, folder = col("topic"), col("folder")
    return filter_data_files(_read_listing(spark, data_dir)).select(
        "path",
        destination_config.moved(folder).alias("moved"),
        hash_prefix(topic, folder).alias("hash_prefix"),
        concat(destination_config.root(topic, folder), lit("/"), "path").alias(
            "destination"
        ),
    )


def _read_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_listing")
