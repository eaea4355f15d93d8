SELECT
    topic, partition_no,
    if(msg_offset < committed_count, 'dt=2024-11-04/hr=23/', 'dt=2024-11-05/hr=06/') || offset_folder AS folder,
    count(*) AS n_messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM json_messages
LEFT JOIN (SELECT * FROM counts WHERE consumer_group = 'reload') USING (topic, partition_no)
GROUP BY ALL
