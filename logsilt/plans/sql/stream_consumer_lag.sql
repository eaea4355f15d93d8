WITH positions AS (
    SELECT consumer_group, topic, partition_no, committed_count, min(epoch_ms(committed_at)) AS reached_ms
    FROM offset_commits JOIN counts USING (consumer_group, topic, partition_no)
    WHERE next_offset = committed_count
    GROUP BY ALL
),
newest AS (
    SELECT topic, partition_no, max(msg_offset) AS newest_offset FROM json_messages GROUP BY ALL
)
SELECT
    consumer_group, topic, partition_no, newest_offset, committed_count,
    newest_offset + 1 - committed_count AS lag_offsets,
    newest_offset >= committed_count AND reached_ms < (SELECT now_ms - 7200000 FROM snapshot) AS stalled
FROM positions JOIN newest USING (topic, partition_no)
