WITH dated AS (
    SELECT path, left(md5(topic || '/' || folder), 4) AS hash_prefix, list_filter(
        string_split(folder, '/'),
        lambda name: regexp_full_match(name, 'dt=\d{4}-\d\d-\d\d') AND TRY_CAST(name[4:] AS DATE) IS NOT NULL
    )[1] >= 'dt=2024-11-01' AS moved
    FROM files
)
SELECT path, moved, hash_prefix, hash_prefix || '/lake' || (1 + moved::INT) || '/' || path AS destination
FROM dated
