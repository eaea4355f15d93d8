SELECT
    root, topic, partition_no, msg_offset, count(*) AS n_copies,
    list_sort(list(DISTINCT path)) AS paths, count(DISTINCT payload) = 1 AS payloads_agree
FROM records
GROUP BY ALL
HAVING n_copies > 1
