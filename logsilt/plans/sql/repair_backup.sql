WITH backup AS (
    SELECT topic, partition_no, msg_offset, arg_min(payload, copy_no) AS stored, count(*) AS n_copies
    FROM records
    WHERE root = 'backup'
    GROUP BY ALL
),
retained AS (
    SELECT topic, partition_no, msg_offset, payload
    FROM json_messages JOIN counts USING (topic, partition_no)
    WHERE consumer_group = 'backup' AND msg_offset < committed_count AND topic IN (SELECT topic FROM backup)
)
SELECT
    topic, partition_no, msg_offset, md5(coalesce(payload, stored)) AS payload_md5,
    CASE WHEN stored IS NULL THEN 'inserted' WHEN stored != payload THEN 'replaced' ELSE 'kept' END AS action,
    coalesce(n_copies - 1, 0) AS dropped_copies
FROM backup FULL JOIN retained USING (topic, partition_no, msg_offset)
