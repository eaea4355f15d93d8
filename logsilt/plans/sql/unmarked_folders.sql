WITH unmarked AS (
    SELECT root, topic, folder, count(*) AS n_files, sum(size_bytes)::BIGINT AS n_bytes, CASE root
        WHEN 'daily' THEN 'dt=____-__-__'
        WHEN 'hourly' THEN 'dt=____-__-__/hr=__'
        WHEN 'minutely' THEN 'dt=____-__-__/hr=__/min=__'
    END AS leaf
    FROM files ANTI JOIN markers USING (root, topic, folder)
    GROUP BY ALL
)
SELECT root, topic, unmarked.folder, n_files, n_bytes, min(markers.folder) AS next_marked
FROM unmarked JOIN markers USING (root, topic)
WHERE unmarked.folder LIKE leaf AND markers.folder LIKE leaf AND markers.folder > unmarked.folder
GROUP BY ALL
