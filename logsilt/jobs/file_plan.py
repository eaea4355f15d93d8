"""Plan a run's batches and output files before writing any data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    unix_millis,
    when,
)

from logsilt.functions.basics import div, evaluate_once
from logsilt.jobs.spec import ArchiveSpec
from logsilt.model import MESSAGE_KEYS, SHARD_KEYS
from logsilt.operators.batching import assign_batches
from logsilt.operators.messages import split_rejects
from logsilt.operators.naming import find_path_collisions
from logsilt.operators.offsets import n_offsets, offset_sets, offset_word_index
from logsilt.operators.side_tables import SideTable
from logsilt.session import in_parallel, union_all
from logsilt.sinks.archive import Archive

_BATCH_KEYS = (*SHARD_KEYS, "batch")
_FILE_KEYS = (*_BATCH_KEYS, "segments")
_IS_FILE = "part = 'written'"
_COPIES_PER_FILE = 1_000_000


class FilePlan:
    """The batches and output files for routed ``tables``, computed in a single aggregation.

    ``consumed`` holds the ``offset_sets`` of all messages read, including those dropped by the route.
    A batch is named after the committed count it starts at, falling back to its minimum offset.
    Per-message sizes are accumulated, and the plan recomputed, only if a batch exceeds the size limit.
    The tables are evaluated several times, so callers should cache them.
    """

    def __init__(
        self,
        archive: Archive,
        spec: ArchiveSpec,
        tables: Sequence[DataFrame],
        clock_ms: int,
        consumed: DataFrame | None = None,
        counts: SideTable | None = None,
    ):
        self._archive, self._spec = archive, spec
        consumed = union_all(map(offset_sets, tables)) if consumed is None else consumed
        consumed, self.tables = (
            _assign_closed_batches if spec.limits else _assign_offset_windows
        )(consumed, tables, spec)
        self._parts = self._find_parts(consumed, counts, clock_ms)
        if spec.byte_bound:
            oversized = self._parts.where(
                f"part = 'consumed' AND batch_bytes > {spec.byte_bound}"
            ).select(*_BATCH_KEYS)
            if not oversized.is_empty:
                consumed, self.tables = _split_windows_by_size(
                    consumed, self.tables, oversized, spec.byte_bound
                )
                self._parts = self._find_parts(consumed, counts, clock_ms)

    def files(self, job: str = "ingest") -> DataFrame:
        """Return the planned files as ledger entries, tagged with the ``job`` type that writes them."""
        files = self._parts.rows.where(_IS_FILE).withColumn("job", lit(job))
        return files.select(
            "path",
            *SHARD_KEYS,
            "segments",
            "generation",
            "batch_offset",
            "n_messages",
            "n_bytes",
            "job",
        )

    def batches(self) -> DataFrame:
        """Return each batch's ``next_offset`` and its written, quarantined and filtered message counts."""

        def count_messages(part: str) -> Column:
            return F.sum(when(col("part") == part, col("n_messages")).otherwise(0))

        return self._parts.rows.groupBy(*SHARD_KEYS, "generation", "batch_offset").agg(
            (F.max("last_offset") + 1).alias("next_offset"),
            count_messages("written").alias("n_written"),
            count_messages("quarantined").alias("n_quarantined"),
            (
                count_messages("consumed")
                - count_messages("written")
                - count_messages("quarantined")
            ).alias("n_filtered"),
        )

    @property
    def is_empty(self) -> bool:
        return self._parts.is_empty

    def placed(self, table: DataFrame) -> DataFrame:
        """Return the valid rows of one of ``tables``, each with the ``path`` of its output file."""
        paths = self._parts.where(_IS_FILE).select(*_FILE_KEYS, "path")
        return paths.join_to(
            split_rejects(table)[0], _FILE_KEYS, "inner", salt_by="msg_offset"
        )

    def check_names(self) -> None:
        """Raise if a planned file would overwrite another planned or committed file."""
        if collision := find_path_collisions(
            union_all([self.files(), self._archive.files()])
        ).first():
            raise ValueError(
                f"several files would be named {collision.path}; change the generation or the template"
            )

    def publish(self, staging_path: Column | None = None) -> None:
        """Write each file to its final ``path``, or to the ``staging_path`` derived from it if given."""

        def publish_route(route_no: int) -> None:
            rows = split_rejects(self.tables[route_no])[0]
            files = self._parts.where(f"{_IS_FILE} AND route_no = {route_no}")
            if not files.where(
                col("n_rows") - col("n_messages") > _COPIES_PER_FILE
            ).is_empty:
                # This many duplicates would overload the task that writes the file, so deduplicate map-side.
                rows = rows.dropDuplicates(
                    [
                        name
                        for name in (*MESSAGE_KEYS, "element_no")
                        if name in rows.columns
                    ]
                )
            if not files.is_empty:
                self._archive.publish(
                    rows,
                    (
                        files
                        if staging_path is None
                        else files.with_column("path", staging_path)
                    ),
                    _FILE_KEYS,
                )

        in_parallel(self._archive.spark, publish_route, range(len(self.tables)))

    def _find_parts(
        self, consumed: DataFrame, counts: SideTable | None, clock_ms: int
    ) -> SideTable:
        """Aggregate statistics per part: an output file, a batch's rejected messages, or all its consumed messages.

        Byte counts include redelivered duplicates, so they are an upper bound.
        """
        keys = [*_FILE_KEYS, "part", "route_no"]
        routed = (
            offset_sets(_tag_parts(t, n), keys, n_bytes=F.sum("n_bytes"))
            for n, t in enumerate(self.tables)
        )
        parts = (
            union_all([consumed.withColumn("part", lit("consumed")), *routed])
            .groupBy(*keys)
            .agg(
                n_offsets().alias("n_messages"),
                F.sum("n_rows").alias("n_rows"),
                F.sum("n_bytes").alias("n_bytes"),
                F.min("first_offset").alias("first_offset"),
                F.max("last_offset").alias("last_offset"),
            )
        )
        parts = _with_batch_start_offset(parts, self._spec, counts)
        batch_bytes = F.sum(when(expr(_IS_FILE), col("n_bytes"))).over(
            Window.partitionBy(*_BATCH_KEYS)
        )
        with_paths = self._spec.named(
            parts.withColumn("batch_bytes", batch_bytes),
            self._archive.format.suffix,
            clock_ms,
        )
        return SideTable(
            with_paths.withColumn("file_no", monotonically_increasing_id()), costly=True
        )


def _with_batch_start_offset(
    parts: DataFrame, spec: ArchiveSpec, counts: SideTable | None
) -> DataFrame:
    batch = col("batch")
    committed_count = lit(None).cast("bigint")
    if counts is not None and not counts.is_empty:
        parts = counts.join_to(parts, SHARD_KEYS, salt_by="batch")
        committed_count = col("committed_count")
    if spec.limits:
        start_offset = when(batch >= 0, batch).otherwise(committed_count)
    else:
        start_offset = when(
            batch == _offset_window(committed_count, spec), committed_count
        )
    min_offset = F.min("first_offset").over(Window.partitionBy(*_BATCH_KEYS))
    return parts.withColumn("batch_offset", coalesce(start_offset, min_offset))


def _tag_parts(table: DataFrame, route_no: int) -> DataFrame:
    is_valid = isnull("error")
    part = when(is_valid, "written").otherwise("quarantined")
    return table.withColumns(
        {
            "segments": when(is_valid, col("segments")),
            "part": part,
            "route_no": lit(route_no),
        }
    )


def _offset_window(offset: Column, spec: ArchiveSpec) -> Column:
    return div(offset, spec.batch_offsets) if spec.batch_offsets else lit(0)


def _assign_offset_windows(
    consumed: DataFrame, tables: Sequence[DataFrame], spec: ArchiveSpec
) -> tuple[DataFrame, list[DataFrame]]:
    """Set ``batch`` to the index of each row's window of ``batch_offsets`` offsets."""
    batched = [
        table.withColumn("batch", _offset_window(col("msg_offset"), spec))
        for table in tables
    ]
    return (
        consumed.withColumn("batch", _offset_window(col("first_offset"), spec)),
        batched,
    )


def _split_windows_by_size(
    consumed: DataFrame,
    tables: Sequence[DataFrame],
    oversized: SideTable,
    max_bytes: int,
) -> tuple[DataFrame, list[DataFrame]]:
    """Split offset windows wherever their cumulative size crosses a multiple of ``max_bytes``.

    Each chunk after the first uses its negated start offset as its ``batch``. A split point depends only
    on the distinct messages before it, so a retry with additional messages splits at the same offsets.
    """
    written = union_all(
        split_rejects(table)[0].select(*_BATCH_KEYS, "msg_offset", "n_bytes")
        for table in tables
    )
    sizes = oversized.join_to(written.distinct(), _BATCH_KEYS, "semi")
    preceding_bytes = F.sum("n_bytes").over(
        Window.partitionBy(*_BATCH_KEYS).orderBy("msg_offset")
    ) - col("n_bytes")
    chunks = (
        sizes.withColumn("piece", div(preceding_bytes, max_bytes))
        .where("piece > 0")
        .groupBy(*_BATCH_KEYS, "piece")
    )
    chunk_starts = chunks.agg(F.min("msg_offset").alias("cut")).groupBy(*_BATCH_KEYS)
    split_points = SideTable(
        chunk_starts.agg(sort_array(collect_list("cut")).alias("cuts")), costly=True
    )
    max_splits = split_points.rows.agg(F.max(size("cuts"))).first()[0] or 1
    strides = lit([1 << power for power in reversed(range(max_splits.bit_length()))])

    def binary_search_step(index: Column, stride: Column) -> Column:
        return when(
            get("cuts", index + stride) <= col("msg_offset"), index + stride
        ).otherwise(index)

    def with_batch(df: DataFrame) -> DataFrame:
        last_split = get("cuts", aggregate(strides, lit(-1), binary_search_step))
        return (
            split_points.join_to(df, _BATCH_KEYS)
            .withColumn("batch", evaluate_once(coalesce(-last_split, "batch")))
            .drop("cuts")
        )

    offsets = consumed.select(*_BATCH_KEYS, _explode_offsets())
    return offset_sets(with_batch(offsets), _BATCH_KEYS), list(map(with_batch, tables))


def _explode_offsets() -> Column:
    """Explode an ``offset_sets`` row into one row per ``msg_offset``."""
    offsets = expr(
        "filter(sequence(first_offset, last_offset), o -> getbit(bits, int(o % 64)) = 1)"
    )
    return explode(offsets).alias("msg_offset")


def _assign_closed_batches(
    consumed: DataFrame, tables: Sequence[DataFrame], spec: ArchiveSpec
) -> tuple[DataFrame, list[DataFrame]]:
    """Assign rows to closed batches, excluding each shard's trailing open batch.

    ``batch`` is the offset after the previous batch, or -1 for a shard's first batch.
    Only written messages count toward the limits, but every consumed offset belongs to a batch.
    """
    metric_cols = (col("n_bytes").alias("size"), unix_millis("broker_ts").alias("ms"))
    written = (
        split_rejects(table)[0].select(*MESSAGE_KEYS, *metric_cols) for table in tables
    )
    all_offsets = union_all(
        [consumed.select(*SHARD_KEYS, _explode_offsets()), *written]
    )
    message_stats = all_offsets.groupBy(*MESSAGE_KEYS).agg(
        coalesce(F.max("size"), lit(0)).alias("n_bytes"),
        F.min("ms").alias("min_ms"),
        F.max("ms").alias("max_ms"),
    )
    closed = assign_batches(message_stats, spec.limits).where("closed")
    assignments = closed.withColumn("batch", expr("coalesce(previous_close + 1, -1)"))
    batch_offset_sets = SideTable(offset_sets(assignments, _BATCH_KEYS), costly=True)

    def with_batch(table: DataFrame) -> DataFrame:
        candidates = batch_offset_sets.join_to(
            table.withColumn("word", offset_word_index()),
            [*SHARD_KEYS, "word"],
            "inner",
        )
        return candidates.where(
            "msg_offset BETWEEN first_offset AND last_offset"
        ).select(*table.columns, "batch")

    return batch_offset_sets.rows, list(map(with_batch, tables))
