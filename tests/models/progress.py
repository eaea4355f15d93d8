"""Reference models that compute the expected output of the monitors, finalizers and streaming tables."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import takewhile

from tests.models.archives import event_day
from tests.models.terms import (
    DAY_MS,
    HOUR_MS,
    LOGS,
    NOW_MS,
    format_timestamp,
    cut,
    get_event_time,
    group_by,
    hour_folder,
    md5,
    to_epoch_ms,
    iter_error_scores,
    shard_of,
    size,
    filter_with_broker_time,
)

PARTITION_GRANULARITIES = (
    (DAY_MS, "dt=%Y-%m-%d"),
    (HOUR_MS, "dt=%Y-%m-%d/hr=%H"),
    (60_000, "dt=%Y-%m-%d/hr=%H/min=%M"),
)


class ApproxPercentile:
    """Matcher that equals any of ``values`` whose relative rank is within 0.001 of the given quantile."""

    def __init__(self, values, quantile):
        self.values, self.share = sorted(values), quantile

    def __eq__(self, value):
        lower_rank, upper_rank = (
            bisect_fn(self.values, value) / len(self.values)
            for bisect_fn in (bisect_left, bisect_right)
        )
        return (
            lower_rank < upper_rank
            and lower_rank <= self.share + 0.001
            and upper_rank >= self.share - 0.001
        )


def iter_committed_and_latest(t, group):
    committed_offsets = t.counts(group)
    for shard, messages in t.shards().items():
        yield from (
            (m, messages[-1])
            for m in messages
            if m.msg_offset + 1 == committed_offsets.get(shard)
        )


def get_shard_times(message_pairs):
    """Return (progress time, partition number, is idle, topic) for each shard, grouped by topic."""
    shard_times = []
    for committed, latest in message_pairs:
        if event_day(committed) and event_day(latest):
            is_idle = (
                get_event_time(committed) == get_event_time(latest) < NOW_MS - HOUR_MS
            )
            shard_times.append(
                (
                    NOW_MS if is_idle else get_event_time(committed),
                    committed.partition_no,
                    is_idle,
                    committed.topic,
                )
            )
    return group_by(shard_times, lambda row: row[-1])


def completion_watermark(t):
    for group in set(t.groups()) - {"backup"}:
        for topic, rows in get_shard_times(iter_committed_and_latest(t, group)).items():
            watermark_ms = min(rows)[0] - HOUR_MS
            slowest_partition = min(rows)[1]
            yield group, topic, len(rows), sum(
                row[2] for row in rows
            ), watermark_ms, slowest_partition, hour_folder(
                watermark_ms, "Asia/Kolkata"
            )


def iter_finalized_partitions(t, root, depth, lookback):
    markers = t.markers()
    existing_dirs = {
        row.path[:i]
        for row in t.rows("archive_listing")
        for i, c in enumerate(row.path)
        if c == "/"
    }
    for topic, rows in get_shard_times(iter_committed_and_latest(t, root)).items():
        end_ms, candidates = (min(rows)[0] - HOUR_MS) // 60_000 * 60_000, []
        while len(candidates) < lookback:
            candidates += [
                format_timestamp(end_ms - period_ms, pattern)
                for period_ms, pattern in PARTITION_GRANULARITIES[:depth]
                if end_ms % period_ms == 0
            ]
            end_ms -= 60_000
        unfinalized = takewhile(
            lambda key: key not in markers,
            ((root, topic, folder) for folder in candidates[:lookback]),
        )
        folders = [key[2] for key in unfinalized if "/".join(key) in existing_dirs]
        for order, folder in enumerate(reversed(folders), start=1):
            yield topic, folder, order, folder.count("/") == depth - 1


def finalize_daily(t):
    return [row[:3] for row in iter_finalized_partitions(t, "daily", 1, 10)]


def finalize_hourly(t):
    return iter_finalized_partitions(t, "hourly", 2, 30)


def finalize_minutely(t):
    return iter_finalized_partitions(t, "minutely", 3, 1500)


def archive_finalize_query(t):
    shard_times = get_shard_times(
        (messages[-1], messages[-1]) for messages in t.shards().values()
    )
    days = group_by(
        filter(event_day, t.messages()),
        lambda m: (m.topic, get_event_time(m) // DAY_MS),
    )
    for (topic, day), rows in days.items():
        if (
            topic in shard_times
            and 1 <= (min(shard_times[topic])[0] - HOUR_MS) // DAY_MS - day <= 10
        ):
            yield topic, format_timestamp(day * DAY_MS, "%Y-%m-%d"), len(rows), len(
                {m.shard for m in rows}
            ), size(rows)


def progress_monitor(t):
    for group in t.groups():
        for committed, latest in iter_committed_and_latest(t, group):
            can_compute_lag = group == "backup" or (
                event_day(committed) and event_day(latest)
            )
            if can_compute_lag and not committed.topic.endswith(".retry"):
                lag_seconds = (
                    0
                    if group == "backup"
                    else int(
                        (get_event_time(latest) - get_event_time(committed)) / 1000
                    )
                )
                yield group, *latest.shard, "lag.offsets", latest.msg_offset - committed.msg_offset, NOW_MS // 1000
                yield group, *latest.shard, "lag.seconds", lag_seconds, NOW_MS // 1000


def lag_history(t):
    shards_by_topic = group_by(t.shards().items(), lambda item: item[0][0])
    for (group, topic), commits in group_by(
        t.rows("offset_commits"), lambda c: (c.consumer_group, c.topic)
    ).items():
        history = [
            (shard_of(c), to_epoch_ms(c.committed_at), c.next_offset) for c in commits
        ]
        for sample_ms in range(NOW_MS - 167 * HOUR_MS, NOW_MS + 1, HOUR_MS):
            backlogs = []
            for shard, messages in shards_by_topic.get(topic, []):
                committed_offset = max(
                    (
                        offset
                        for commit_shard, ms, offset in history
                        if commit_shard == shard and ms <= sample_ms
                    ),
                    default=0,
                )
                arrived = (
                    m
                    for m in messages
                    if m.broker_ms is not None and m.broker_ms <= sample_ms
                )
                backlogs.append(
                    [m for m in arrived if m.msg_offset >= committed_offset]
                )
            yield group, topic, sample_ms, sum(map(len, backlogs)), sum(
                map(size, backlogs)
            ), max(map(len, backlogs), default=0)


def start_positions(t):
    for group in t.groups():
        committed_offsets = t.counts(group)
        for shard, messages in t.shards().items():
            committed_offset = committed_offsets.get(shard)
            log_start = messages[0].msg_offset
            log_end = messages[-1].msg_offset + 1
            state = (
                "new"
                if committed_offset is None
                else (
                    "expired"
                    if committed_offset < log_start
                    else "ahead" if committed_offset > log_end else "resume"
                )
            )
            for policy, reset_offset in (("earliest", log_start), ("latest", log_end)):
                start_offset = committed_offset if state == "resume" else reset_offset
                pending_count = sum(m.msg_offset >= start_offset for m in messages)
                yield group, *shard, policy, state, start_offset, pending_count, (
                    log_start - committed_offset if state == "expired" else 0
                )


def due_for_flush(t):
    for group in ("daily", "reload"):
        committed_offsets = t.counts(group)
        pending = [
            m
            for m in t.messages()
            if m.msg_offset >= committed_offsets.get(m.shard, 0) and event_day(m)
        ]
        exceeds_file_limit = len({(m.shard, event_day(m)) for m in pending}) > 100
        for shard, rows in group_by(pending, shard_of).items():
            first_messages = (first for first, *_ in group_by(rows, event_day).values())
            creation_times = [
                NOW_MS if first.broker_ms is None else first.broker_ms
                for first in first_messages
            ]
            age_seconds = NOW_MS // 1000 - int(max(creation_times) / 1000)
            flush_triggers = (
                size(rows) >= 10_000,
                age_seconds >= 3600,
                exceeds_file_limit,
                shard[0].startswith("billing."),
            )
            yield group, *shard, size(rows), len(
                creation_times
            ), age_seconds, *flush_triggers, any(flush_triggers)


def error_budget(t):
    for shard, messages in t.shards().items():
        steps = list(iter_error_scores(messages))
        for limit in (50, 1000):
            breach_offsets = [m.msg_offset for m, _, score in steps if score > limit]
            peak_score, (_, failures, final_score) = (
                max(step[2] for step in steps),
                steps[-1],
            )
            yield *shard, limit, failures, peak_score, final_score, min(
                breach_offsets, default=None
            ), len(breach_offsets)


def stream_error_budget(t):
    for shard, messages in t.shards().items():
        steps = list(enumerate(iter_error_scores(messages), start=1))
        for limit in (50, 1000):
            processed_count, (message, failures, score) = next(
                (step for step in steps if step[1][2] > limit), steps[-1]
            )
            yield *shard, limit, (
                message.msg_offset if score > limit else None
            ), processed_count - failures, failures, score


def traffic_stats(t):
    delivery_counts = Counter(row.topic for row in t.rows("json_log"))
    messages_by_topic = group_by(t.messages(), lambda m: m.topic)
    files_by_topic = group_by(t.files("daily"), lambda f: f.topic)
    for topic in messages_by_topic | files_by_topic:
        rows, files = messages_by_topic.get(topic, []), files_by_topic.get(topic, [])
        sizes = [len(m.payload) for m in rows if event_day(m)]
        size_stats = (
            (min(sizes), max(sizes), sum(sizes) / len(sizes))
            if sizes
            else (None, None, None)
        )
        counts = (
            len(rows),
            delivery_counts[topic] - len(rows),
            len(rows) - len(sizes),
            sum(sizes),
        )
        yield topic, *counts, *size_stats, len(files), sum(f.size_bytes for f in files)


def message_size_percentiles(t):
    for log in LOGS:
        for topic, rows in group_by(t.messages(log), lambda m: m.topic).items():
            sizes = [len(m.payload) for m in rows]
            yield log, topic, len(sizes), max(sizes), *(
                ApproxPercentile(sizes, quantile) for quantile in (0.5, 0.9, 0.99)
            )


def lateness_percentiles(t):
    valid_messages = (
        m for m in t.messages() if get_event_time(m) and (m.broker_ms or 0) >= 10**12
    )
    for topic, rows in group_by(valid_messages, lambda m: m.topic).items():
        delays = [m.broker_ms - get_event_time(m) for m in rows]
        late_count = sum(
            m.broker_ms > (get_event_time(m) // DAY_MS + 1) * DAY_MS + HOUR_MS
            for m in rows
        )
        yield topic, len(rows), late_count, *(
            ApproxPercentile(delays, quantile) for quantile in (0.5, 0.95, 0.99)
        )


def read_log_stream(t):
    for log in LOGS:
        for m in t.messages(log):
            headers = [
                f"{h['header_key'] or ''}={(h['header_value'] or b'').hex()}"
                for h in m.headers or []
            ]
            yield log, *m.id, m.msg_key.hex(), len(m.payload), md5(
                m.payload
            ), m.broker_ms, headers


def stream_batches(t):
    for shard, messages in t.shards().items():
        for batch, is_closed in cut(
            filter_with_broker_time(messages), 10_000, 36 * HOUR_MS
        ):
            if is_closed:
                closed_by = "size" if size(batch) >= 10_000 else "span"
                yield *shard, batch[0].msg_offset, batch[-1].msg_offset, len(
                    batch
                ), size(batch), closed_by


def stream_traffic_windows(t):
    for key, rows in group_by(
        t.messages(), lambda m: (m.topic, (m.broker_ms or 0) // HOUR_MS * HOUR_MS)
    ).items():
        sizes = [len(m.payload) for m in rows if event_day(m)]
        yield *key, len(rows), len(rows) - len(sizes), sum(sizes), max(
            sizes, default=None
        )


def stream_offset_upsert(t):
    for key, commits in group_by(
        t.rows("offset_commits"), lambda c: (c.consumer_group, *shard_of(c))
    ).items():
        committed_offset = max(c.next_offset for c in commits)
        last_advanced_at = min(
            c.committed_at for c in commits if c.next_offset == committed_offset
        )
        yield *key, committed_offset, to_epoch_ms(last_advanced_at), to_epoch_ms(
            max(c.committed_at for c in commits)
        )


def stream_consumer_lag(t):
    shards = t.shards()
    for (
        group,
        topic,
        partition_no,
        committed_offset,
        last_advanced_ms,
        _,
    ) in stream_offset_upsert(t):
        if messages := shards.get((topic, partition_no)):
            lag = messages[-1].msg_offset + 1 - committed_offset
            is_stalled = lag > 0 and NOW_MS - last_advanced_ms > 2 * HOUR_MS
            yield group, topic, partition_no, messages[
                -1
            ].msg_offset, committed_offset, lag, is_stalled
