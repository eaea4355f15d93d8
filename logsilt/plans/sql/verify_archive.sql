WITH by_batch AS (
    SELECT
        root, topic, partition_no, sum(n_files)::BIGINT AS n_files, count(*) AS n_batches,
        sum(n_records)::BIGINT AS n_records, count(*) FILTER (n_records != expected) AS bad_batches
    FROM batches
    GROUP BY ALL
),
by_offset AS (
    SELECT
        root, topic, partition_no, count(*) FILTER (copy_no = 2) AS doubled_offsets,
        max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS missing_offsets
    FROM records
    GROUP BY ALL
)
SELECT *, bad_batches + doubled_offsets + missing_offsets = 0 AS passed
FROM by_batch JOIN by_offset USING (root, topic, partition_no)
