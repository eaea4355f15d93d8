"""Keys, schemas and units shared across the library.

A *shard* is one partition of one topic; ordering and commits are per shard. A *message* is identified by
its offset in a shard and may be delivered more than once. A consumer group's *committed count* for a
shard is its last archived offset plus one.
"""

SHARD_KEYS = ("topic", "partition_no")
MESSAGE_KEYS = (*SHARD_KEYS, "msg_offset")
GROUP_SHARD_KEYS = ("consumer_group", *SHARD_KEYS)
ROOT_SHARD_KEYS = ("root", *SHARD_KEYS)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

SHARD_SCHEMA = "topic string, partition_no bigint"
HEADERS_TYPE = "array<struct<header_key:string,header_value:binary>>"
CONTENT_SCHEMA = (
    "msg_offset bigint, msg_key binary, payload binary, broker_ts timestamp"
)
LOG_SCHEMA = f"{SHARD_SCHEMA}, {CONTENT_SCHEMA}, headers {HEADERS_TYPE}"
LOG_COLUMNS = (*MESSAGE_KEYS, "msg_key", "payload", "broker_ts", "headers")
LISTING_SCHEMA = "path string, size_bytes bigint, modified_at timestamp"
