WITH ranges AS (
    SELECT *, min(batch_offset) OVER (
        PARTITION BY root, topic, partition_no ORDER BY batch_offset RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    ) AS next_batch
    FROM files
)
SELECT
    kept.path, kept.size_bytes, count(*) AS n_spoiled, min(greatest(kept.batch_offset, bad.batch_offset)) AS read_from
FROM ranges AS kept JOIN ranges AS bad USING (topic, partition_no)
WHERE kept.root = 'backup' AND bad.root = 'daily' AND bad.folder = 'dt=2024-10-31'
    AND coalesce(kept.batch_offset < bad.next_batch, true) AND coalesce(bad.batch_offset < kept.next_batch, true)
GROUP BY ALL
