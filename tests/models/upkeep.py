"""Reference models that compute the expected results of archive audits, inventories and repairs."""

import math
import re
from collections import Counter
from itertools import pairwise

from tests.models.archives import event_day
from tests.models.terms import (
    NOW_MS,
    get_event_time,
    group_by,
    hour_folder,
    parse_iso_time,
    md5,
    to_epoch_ms,
    offset_folder,
    path_parts,
    size,
    span,
)

LEAF_PARTITION_PATTERNS = {
    "daily": r"dt=[\d-]{10}",
    "hourly": r"dt=[\d-]{10}/hr=\d\d",
    "minutely": r"dt=[\d-]{10}/hr=\d\d/min=\d\d",
}


def group_by_root_shard(rows):
    return group_by(rows, lambda r: (r.root, *r.shard))


def group_by_offset(records):
    return group_by(records, lambda r: (*r.shard, r.msg_offset))


def batches(records):
    """Return (start offset, records, expected count) for each batch. The last batch's expected count is None."""
    by_batch = group_by(records, lambda r: r.batch_offset)
    return [
        (start, by_batch[start], end and end - start)
        for start, end in pairwise([*sorted(by_batch), None])
    ]


def count_mismatched_batches(shard_batches):
    return sum(len(rows) != expected for _, rows, expected in shard_batches[:-1])


def audit_counts(t):
    for key, records in group_by_root_shard(t.records()).items():
        for start, rows, expected in batches(records):
            status = "last"
            if expected is not None:
                status = (
                    "short"
                    if len(rows) < expected
                    else "surplus" if len(rows) > expected else "ok"
                )
            yield *key, start, len({r.path for r in rows}), len(rows), expected, status


def audit_offset_range(t):
    for key, records in group_by_root_shard(t.records()).items():
        start_offset = max(
            (r.batch_offset for r in records if r.batch_offset <= 10**7), default=10**7
        )
        if in_range := [
            batch for batch in batches(records) if start_offset <= batch[0] < 2 * 10**7
        ]:
            yield *key, in_range[0][0], in_range[-1][0], len(in_range), sum(
                len(b[1]) for b in in_range
            ), count_mismatched_batches(in_range)


def verify_archive(t):
    for key, records in group_by_root_shard(t.records()).items():
        offset_counts, shard_batches = Counter(r.msg_offset for r in records), batches(
            records
        )
        errors = (
            count_mismatched_batches(shard_batches),
            sum(n > 1 for n in offset_counts.values()),
            max(offset_counts) - min(offset_counts) + 1 - len(offset_counts),
        )
        yield *key, len({r.path for r in records}), len(shard_batches), len(
            records
        ), *errors, not any(errors)


def audit_duplicates(t):
    for key, rows in group_by(
        t.records(), lambda r: (r.root, *r.shard, r.msg_offset)
    ).items():
        if len(rows) > 1:
            yield *key, len(rows), list(dict.fromkeys(r.path for r in rows)), len(
                {r.payload for r in rows}
            ) == 1


def audit_gaps(t):
    for key, records in group_by_root_shard(t.records()).items():
        for previous, current in pairwise(
            rows[0] for _, rows in sorted(group_by_offset(records).items())
        ):
            if gap_size := current.msg_offset - previous.msg_offset - 1:
                yield *key, previous.msg_offset + 1, current.msg_offset - 1, gap_size, previous.path, current.path


def misrouted_records(t):
    for path, rows in group_by(t.records("daily"), lambda r: r.path).items():
        if invalid := [r for r in rows if event_day(r) != r.folder]:
            days = [event_day(r) for r in invalid]
            unparsable = days.count(None)
            yield path, len(rows), len(invalid) - unparsable, unparsable, span(invalid)[
                1
            ], sorted(set(days) - {None})


def reconcile_groups(t):
    backup, daily = (
        {key: rows[0] for key, rows in group_by_offset(t.records(root)).items()}
        for root in ("backup", "daily")
    )
    group_counts = t.counts("backup"), t.counts("daily")
    for key in backup | daily:
        backup_row = backup.get(key)
        daily_row = daily.get(key)
        if any(
            key[2] >= committed_counts.get(key[:2], 0)
            for committed_counts in group_counts
        ):
            continue
        if not daily_row:
            yield *key, (
                "lost" if event_day(backup_row) else "skipped"
            ), backup_row.path, None
        elif not backup_row or backup_row.payload != daily_row.payload:
            yield *key, (
                "differs" if backup_row else "no_backup"
            ), backup_row and backup_row.path, daily_row.path


def reconcile_log_with_backup(t):
    archived = group_by_offset(t.records("backup"))
    committed_counts = t.counts("backup")

    def classify_message(m):
        copies = archived.get(m.id, [])
        payload_differs = any(copy.payload != m.payload for copy in copies)
        conditions = (
            m.msg_offset >= committed_counts.get(m.shard, 0),
            not copies,
            payload_differs,
            len(copies) > 1,
        )
        return [*conditions, True].index(True)

    for shard, messages in t.shards().items():
        if any(key[0] == shard[0] for key in archived):
            statuses = list(map(classify_message, messages))
            first_error_offset = next(
                (
                    m.msg_offset
                    for m, status in zip(messages, statuses)
                    if 0 < status < 4
                ),
                None,
            )
            yield *shard, *map(statuses.count, range(5)), first_error_offset


def repair_backup(t):
    archived = group_by_offset(t.records("backup"))
    committed_counts = t.counts("backup")
    topics = {key[0] for key in archived}
    source = {
        m.id: m
        for m in t.messages()
        if m.topic in topics and m.msg_offset < committed_counts.get(m.shard, 0)
    }
    for key in archived | source:
        copies = archived.get(key, [])
        payload = (source.get(key) or copies[0]).payload
        action = (
            "inserted"
            if not copies
            else "kept" if payload == copies[0].payload else "replaced"
        )
        yield *key, md5(payload), action, len(copies[1:])


def backfill_from_backup(t):
    days = ("dt=2024-10-30", "dt=2024-10-31", "dt=2024-11-01")
    committed_counts = t.counts("daily")
    keyed_offsets = [
        ((*r.shard, r.folder, r.generation), r.msg_offset)
        for r in t.records("daily")
        if r.folder not in days
    ]
    for record, *_ in group_by_offset(t.records("backup")).values():
        if (
            record.msg_offset < committed_counts.get(record.shard, 0)
            and event_day(record) in days
        ):
            keyed_offsets.append(
                ((*record.shard, event_day(record), 3), record.msg_offset)
            )
    for key, rows in group_by(keyed_offsets, lambda row: row[0]).items():
        yield *key, len(rows), len(set(rows)), min(rows)[1], max(rows)[1]


def take_over_archive(t):
    committed_counts = t.counts("daily")
    records = t.records("daily")
    keyed_rows = [
        ((*r.shard, r.folder, r.generation), r)
        for r in records
        if r.batch_offset < committed_counts.get(r.shard, 0)
    ]
    topics = {r.topic for r in records}
    for m in t.messages():
        if (
            m.topic in topics
            and m.msg_offset >= committed_counts.get(m.shard, 0)
            and event_day(m)
        ):
            keyed_rows.append(((*m.shard, event_day(m), 3), m))
    for key, group in group_by(keyed_rows, lambda row: row[0]).items():
        offsets = [row.msg_offset for _, row in group]
        yield *key, len(offsets), len(set(offsets)), min(offsets), max(offsets), size(
            [row for _, row in group]
        )


def compact_archive(t):
    markers = t.markers()
    for (topic, partition_no, folder), rows in group_by(
        t.records("daily"), lambda r: (*r.shard, r.folder)
    ).items():
        if ("daily", topic, folder) in markers:
            deduplicated = [copies[0] for copies in group_by_offset(rows).values()]
            path = f"daily/{topic}/{folder}/3_{partition_no}_{min(r.batch_offset for r in rows):020d}.parquet"
            yield path, len({r.path for r in rows}), len(rows) - len(deduplicated), len(
                deduplicated
            ), size(deduplicated)


def list_archive(t):
    for row in t.rows("archive_listing"):
        if row.path.split("/")[-1] != "_SUCCESS":
            parts = path_parts(row.path)
            yield row.path, bool(parts), *(
                list(parts.values())[:7] if parts else [None] * 7
            ), row.size_bytes


def late_files(t):
    by_topic = group_by(t.files(), lambda f: (f.root, f.topic))
    for key, marker in t.markers().items():
        files = [
            f
            for f in by_topic.get(key[:2], [])
            if f.path.startswith("/".join(key) + "/")
        ]
        if late := [f for f in files if f.modified_at > marker.modified_at]:
            delay = max(f.modified_at for f in late) - marker.modified_at
            yield *key, len(files), len(late), sum(f.size_bytes for f in late), int(
                delay.total_seconds()
            )


def get_marked_leaf_partitions(t):
    return sorted(
        key
        for key in t.markers()
        if key[0] in LEAF_PARTITION_PATTERNS
        and re.fullmatch(LEAF_PARTITION_PATTERNS[key[0]], key[2])
    )


def unmarked_folders(t):
    marked_by_topic = group_by(get_marked_leaf_partitions(t), lambda key: key[:2])
    for key, files in group_by(
        t.files(), lambda f: (f.root, f.topic, f.folder)
    ).items():
        marked_at_or_after = [
            marked_key
            for marked_key in marked_by_topic.get(key[:2], [])
            if marked_key >= key
        ]
        if (
            marked_at_or_after
            and marked_at_or_after[0] != key
            and re.fullmatch(LEAF_PARTITION_PATTERNS[key[0]], key[2])
        ):
            yield *key, len(files), sum(
                f.size_bytes for f in files
            ), marked_at_or_after[0][2]


def register_partitions(t):
    for root, topic, folder in get_marked_leaf_partitions(t):
        default_name = re.sub("[^a-z0-9]", "_", f"{root}_{topic}".lower())
        table_name = (
            "charges" if (root, topic) == ("daily", "billing.charges") else default_name
        )
        if root != "minutely":
            yield f"{root}/{topic}/{folder}", table_name, folder[3:13], folder[
                17:
            ] or None


def uncommitted_files(t):
    for root, files in group_by(t.files(), lambda f: f.root).items():
        committed_counts = t.counts(root)
        for f in files:
            if f.batch_offset >= committed_counts.get(f.shard, 0):
                age_seconds = int((NOW_MS - to_epoch_ms(f.modified_at)) / 1000)
                yield f.path, f.batch_offset, committed_counts.get(
                    f.shard
                ), f.size_bytes, age_seconds


def locate_offsets(t):
    files_by_folder = group_by(t.files(), lambda f: (f.root, f.shard, f.folder))
    for m in t.messages():
        for root, folder in (
            ("backup", offset_folder(m)),
            ("hourly", hour_folder(get_event_time(m))),
        ):
            candidates = (
                f
                for f in files_by_folder.get((root, m.shard, folder), [])
                if f.batch_offset <= m.msg_offset
            )
            best_match = min(
                candidates,
                key=lambda f: (-f.batch_offset, -f.generation, f.path),
                default=None,
            )
            if folder:
                yield root, *m.id, best_match and best_match.path, best_match and best_match.batch_offset


def backfill_plan(t):
    def get_offset_ranges(files):
        return [
            (f, start, start + (length or math.inf))
            for start, rows, length in batches(files)
            for f in rows
        ]

    shards = group_by_root_shard(t.files())
    for (root, *shard), files in shards.items():
        target_ranges = [
            entry
            for entry in get_offset_ranges(shards.get(("daily", *shard), []))
            if entry[0].folder == "dt=2024-10-31"
        ]
        for file, start, end in get_offset_ranges(files if root == "backup" else []):
            if overlap_starts := [
                max(start, low)
                for _, low, high in target_ranges
                if max(start, low) < min(end, high)
            ]:
                yield file.path, file.size_bytes, len(overlap_starts), min(
                    overlap_starts
                )


def path_template(t):
    def format_stem(f):
        return f"{f.generation}_{f.partition_no}_{f.batch_offset:020d}"

    def render_path(f):
        return f"{f.root}/{f.topic}/{f.folder.split('/')[0]}/20241105_06-00_{format_stem(f)}{f.extension}"

    files_by_new_path = group_by(t.files(), render_path)
    for new_path, files in files_by_new_path.items():
        for f in files:
            yield f.path, new_path, len(files) > 1, md5(
                f"{f.topic}/{f.folder}/{format_stem(f)}".encode()
            )[:4]


def destination_roots(t):
    for f in t.files():
        prefix = md5(f"{f.topic}/{f.folder}".encode())[:4]
        dt_values = (
            segment[3:]
            for segment in f.folder.split("/")
            if segment.startswith("dt=") and len(segment) == 13
        )
        if date := next(
            (value for value in dt_values if parse_iso_time(value) is not None), None
        ):
            uses_new_root = date >= "2024-11-01"
            yield f.path, uses_new_root, prefix, f"{prefix}/lake{1 + uses_new_root}/{f.path}"
        else:
            yield f.path, None, prefix, None
