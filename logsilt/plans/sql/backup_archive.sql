SELECT
    source, topic, partition_no, offset_folder AS folder,
    count(*) AS n_messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    sum(size)::BIGINT AS n_bytes
FROM messages
GROUP BY ALL
